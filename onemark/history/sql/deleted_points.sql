SELECT objectid, globalid, projeto, nome_ponto, gdb_to_date AS deleted_at,
       (SELECT count(*) FROM current_occupations WHERE parentglobalid = h.globalid)
           AS occupations_left,
       EXISTS (SELECT 1 FROM current_points p WHERE p.globalid = h.globalid) AS id_still_current
FROM bases_history h
WHERE objectid NOT IN (SELECT objectid FROM current_points)
QUALIFY row_number() OVER (PARTITION BY objectid
                           ORDER BY gdb_from_date DESC NULLS LAST, row_id DESC) = 1
