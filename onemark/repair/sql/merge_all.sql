SELECT project_key AS projeto, name_key AS nome_ponto, status, members,
       survivor_objectid, survivor_globalid, rows_deleted, children_moved
FROM duplicate_verdicts
