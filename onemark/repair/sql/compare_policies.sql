WITH members AS (
    SELECT *,
           coalesce(if(policy = 'exact', objectid <> survivor_objectid,
                       globalid <> survivor_globalid), false) AS loser,
           row_number() OVER (PARTITION BY policy, survivor_row_id, globalid
                              ORDER BY loser DESC) = 1 AS first_of_id
    FROM duplicate_members, unnest(['exact', 'aliases', 'patterns']) AS policies(policy)
)
SELECT project_key AS projeto, name_key AS nome_ponto, policy,
       CASE WHEN policy = 'aliases' AND count(globalid) < count(*) THEN 'null_id'
            WHEN survivor_globalid IS NULL THEN 'null_survivor_id'
            WHEN policy <> 'patterns' AND bool_or(loser AND children = 0) THEN 'childless_loser'
            WHEN policy = 'exact' AND bool_or(loser AND NOT first_of_id) THEN 'moved_mismatch'
            WHEN policy = 'exact' AND count(*) FILTER (NOT loser) > 1 THEN 'deleted_mismatch'
            ELSE 'ok' END AS status,
       CASE WHEN status <> 'ok' THEN 0
            WHEN policy = 'aliases' THEN sum(holders) FILTER (first_of_id) - 1
            ELSE count(*) FILTER (loser) END::BIGINT AS rows_deleted,
       if(status = 'ok', sum(if(loser AND first_of_id, children, 0)), 0)::BIGINT AS children_moved
FROM members
GROUP BY project_key, name_key, policy, survivor_globalid
