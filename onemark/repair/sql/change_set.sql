WITH applied AS (
    SELECT * FROM alias_verdicts WHERE status = 'ok'
), ids AS (
    SELECT DISTINCT applied.*, m.globalid AS held FROM applied JOIN alias_members m USING (rule_id)
)
SELECT rule_id, 'occupations' AS table_name, row_id, objectid, globalid, 'reparent' AS change,
       'parentglobalid' AS column_name, held AS old_value, survivor_globalid AS new_value
FROM ids JOIN current_occupations ON parentglobalid = held AND held <> survivor_globalid
UNION ALL
SELECT rule_id, 'bases', row_id, objectid, globalid, 'delete', NULL, NULL, NULL
FROM ids JOIN current_points ON globalid = held AND row_id <> survivor_row_id
UNION ALL
SELECT rule_id, 'bases', row_id, objectid, globalid, 'rename', 'projeto', projeto, canonical_project
FROM applied JOIN current_points ON row_id = survivor_row_id
WHERE projeto IS DISTINCT FROM canonical_project
UNION ALL
SELECT rule_id, 'bases', row_id, objectid, globalid,
       'rename', 'nome_ponto', nome_ponto, canonical_point
FROM applied JOIN current_points ON row_id = survivor_row_id
WHERE nome_ponto IS DISTINCT FROM canonical_point
