WITH ids AS (
    SELECT DISTINCT v.*, m.globalid
    FROM alias_verdicts v JOIN alias_members m USING (rule_id) WHERE status = 'ok'
)
SELECT row_id, objectid, globalid,
       if(rule_id IS NULL, projeto, canonical_project) AS projeto,
       if(rule_id IS NULL, nome_ponto, canonical_point) AS nome_ponto,
       local_ponto, tipo_ponto, cadastrador, created_date, created_user, rule_id
FROM current_points LEFT JOIN ids USING (globalid)
WHERE rule_id IS NULL OR row_id = survivor_row_id
