SELECT project_key AS projeto, name_key AS nome_ponto, status = 'ok' AS repaired,
       survivor_objectid, survivor_globalid, rows_deleted, children_moved
FROM duplicate_verdicts
WHERE survivor_row_id IN (
    SELECT m.survivor_row_id
    FROM duplicate_members m LEFT JOIN current_occupations o ON o.parentglobalid = m.globalid
    WHERE m.gdb_from_date >= TIMESTAMP '2025-10-01' OR o.gdb_from_date >= TIMESTAMP '2025-10-01'
)
