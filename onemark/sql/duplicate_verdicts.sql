-- Each duplicate group with its status under the exact policy and the totals of its repair.
SELECT project_key, name_key, survivor_row_id, survivor_objectid, survivor_globalid,
       count(*) AS members,
       CASE WHEN bool_or(contested) THEN 'overlap'
            WHEN survivor_globalid IS NULL THEN 'null_survivor_id'
            WHEN bool_or(loser AND children = 0) THEN 'childless_loser'
            WHEN count(DISTINCT globalid) FILTER (loser) < count(*) FILTER (loser)
                THEN 'moved_mismatch'
            WHEN count(*) FILTER (NOT loser) > 1 THEN 'deleted_mismatch'
            ELSE 'ok' END AS status,
       if(status = 'ok', count(*) FILTER (loser), 0) AS rows_deleted,
       if(status = 'ok', sum(children) FILTER (loser), 0)::BIGINT AS children_moved
FROM (
    SELECT m.*,
           m.objectid <> m.survivor_objectid AS loser,
           EXISTS (SELECT 1 FROM duplicate_members x
                   WHERE x.globalid = m.globalid AND x.survivor_row_id <> m.survivor_row_id)
               AS contested
    FROM duplicate_members m
)
GROUP BY project_key, name_key, survivor_row_id, survivor_objectid, survivor_globalid
