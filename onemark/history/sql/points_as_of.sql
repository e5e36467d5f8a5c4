WITH holding AS (
    SELECT * FROM (SELECT true AS is_point, * FROM bases_history
                   UNION ALL BY NAME SELECT false AS is_point, * FROM occupations_history)
    WHERE gdb_from_date <= TIMESTAMP '2024-07-01' AND gdb_to_date > TIMESTAMP '2024-07-01'
    QUALIFY row_number() OVER (PARTITION BY is_point, objectid
                               ORDER BY gdb_from_date DESC, row_id DESC) = 1
)
SELECT objectid, row_id, globalid, projeto, nome_ponto, created_date,
       (SELECT count(*) FROM holding o WHERE o.parentglobalid = p.globalid) AS occupations
FROM holding p WHERE is_point
