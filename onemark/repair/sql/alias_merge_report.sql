WITH firsts AS (
    SELECT * FROM alias_members WHERE globalid <> survivor_globalid
    QUALIFY seniority = min(seniority) OVER (PARTITION BY rule_id, globalid)
), lists AS (
    SELECT rule_id,
           string_agg('ObjectID: ' || objectid || chr(10) || 'GlobalID: ' || globalid,
                      chr(10) || chr(10) ORDER BY seniority) AS text
    FROM firsts GROUP BY rule_id
)
SELECT rule_id, canonical_project, canonical_point, survivor_objectid, survivor_globalid,
       coalesce(text, 'Nenhuma outra base precisou ser convertida.') AS losers, children_moved
FROM alias_verdicts LEFT JOIN lists USING (rule_id)
WHERE status = 'ok'
