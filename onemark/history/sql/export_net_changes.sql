WITH versions AS (
    SELECT 'bases' AS table_name, * FROM bases_history
    UNION ALL BY NAME
    SELECT 'occupations' AS table_name, * FROM occupations_history
), states AS (
    SELECT table_name, objectid, row_id, gdb_from_date, gdb_to_date,
           struct_pack(globalid, parentglobalid, projeto, nome_ponto, local_ponto, tipo_ponto,
                       cadastrador, created_date, created_user) AS content
    FROM versions
), old_states AS (
    SELECT DISTINCT ON (table_name, objectid) * FROM states
    WHERE gdb_from_date <= TIMESTAMP '2024-07-01' AND gdb_to_date > TIMESTAMP '2024-07-01'
    ORDER BY gdb_from_date DESC, row_id DESC
), new_states AS (
    SELECT DISTINCT ON (table_name, objectid) * FROM states
    WHERE gdb_to_date::DATE = DATE '9999-12-31'
    ORDER BY gdb_from_date DESC NULLS LAST, row_id DESC
)
SELECT table_name, objectid,
       CASE WHEN o.row_id IS NULL THEN 'insert' WHEN n.row_id IS NULL THEN 'delete' ELSE 'update' END AS change,
       CASE WHEN table_name = 'occupations' THEN 2 WHEN n.row_id IS NULL THEN 3 ELSE 1 END::BIGINT AS phase,
       o.row_id AS old_row_id, n.row_id AS new_row_id, unnest(coalesce(n.content, o.content))
FROM old_states o FULL JOIN new_states n USING (table_name, objectid)
WHERE o.content IS DISTINCT FROM n.content
