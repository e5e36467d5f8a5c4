-- Each alias rule with its status and the totals of its repair.
SELECT rule_id, canonical_project, canonical_point,
       survivor_row_id, survivor_objectid, survivor_globalid,
       count(row_id) AS members,
       count(DISTINCT globalid) AS distinct_ids,
       count(row_id) - count(globalid) AS null_ids,
       CASE WHEN bool_or(contested) THEN 'overlap'
            WHEN members = 0 THEN 'no_match'
            WHEN null_ids > 0 THEN 'null_id'
            WHEN bool_or(globalid <> survivor_globalid AND children = 0) THEN 'childless_loser'
            ELSE 'ok' END AS status,
       if(status = 'ok', sum(holders) FILTER (first_of_id) - 1, 0)::BIGINT AS rows_deleted,
       if(status = 'ok', sum(if(first_of_id AND globalid <> survivor_globalid, children, 0)), 0)
           ::BIGINT AS children_moved
FROM alias_rules
LEFT JOIN (
    SELECT *,
           count(DISTINCT rule_id) OVER (PARTITION BY claim) > 1 AS contested,
           row_number() OVER (PARTITION BY rule_id, globalid) = 1 AS first_of_id
    FROM alias_members
) USING (rule_id)
GROUP BY rule_id, canonical_project, canonical_point,
         survivor_row_id, survivor_objectid, survivor_globalid
