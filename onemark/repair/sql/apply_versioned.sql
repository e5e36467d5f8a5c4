WITH new_versions AS (
    SELECT 'bases' AS table_name, row_id, objectid, globalid, canonical_project AS projeto,
           canonical_point AS nome_ponto, NULL AS parentglobalid, created_date
    FROM current_points p JOIN pattern_verdicts ON globalid = survivor_globalid AND status = 'ok'
    WHERE p.projeto IS DISTINCT FROM canonical_project
       OR p.nome_ponto IS DISTINCT FROM canonical_point
    UNION
    SELECT 'occupations', o.row_id, o.objectid, o.globalid,
           NULL, NULL, survivor_globalid, o.created_date
    FROM current_occupations o JOIN pattern_losers l ON l.globalid = o.parentglobalid
), closed AS (
    SELECT table_name, row_id, TIMESTAMP '2026-02-01' AS closing FROM new_versions
    UNION SELECT 'bases', row_id, TIMESTAMP '2026-02-01' FROM pattern_losers
), stored AS (
    SELECT *, coalesce(coalesce(closing, gdb_to_date)::DATE = DATE '9999-12-31', false) AS holds
    FROM (SELECT 'bases' AS table_name, * FROM bases_history
          UNION ALL BY NAME SELECT 'occupations' AS table_name, * FROM occupations_history)
    LEFT JOIN closed USING (table_name, row_id)
)
SELECT table_name, row_id AS source_row_id, false AS is_new, objectid, globalid, projeto,
       nome_ponto, parentglobalid, created_date, gdb_from_date,
       if(holds, NULL, coalesce(closing, gdb_to_date)) AS closed_at, holds AS is_current
FROM stored
UNION ALL
SELECT table_name, row_id, true, objectid, globalid, projeto, nome_ponto, parentglobalid,
       created_date, TIMESTAMP '2026-02-01', NULL, true
FROM new_versions
