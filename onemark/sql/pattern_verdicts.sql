-- Each pattern rule with its status and the totals of its repair.
SELECT rule_id, canonical_project, canonical_point, survivor_objectid, survivor_globalid,
       count(row_id) AS members,
       CASE WHEN bool_or(contested) THEN 'overlap'
            WHEN members = 0 THEN 'no_match'
            WHEN survivor_globalid IS NULL THEN 'null_survivor_id'
            ELSE 'ok' END AS status,
       if(status = 'ok', count(*) FILTER (globalid <> survivor_globalid), 0) AS rows_deleted,
       if(status = 'ok', sum(if(first_of_id AND globalid <> survivor_globalid, children, 0)), 0)
           ::BIGINT AS children_moved
FROM pattern_rules
LEFT JOIN (
    SELECT *,
           count(DISTINCT rule_id) OVER (PARTITION BY claim) > 1 AS contested,
           row_number() OVER (PARTITION BY rule_id, globalid) = 1 AS first_of_id
    FROM pattern_members
) USING (rule_id)
GROUP BY rule_id, canonical_project, canonical_point, survivor_objectid, survivor_globalid
