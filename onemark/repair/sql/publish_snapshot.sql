WITH stages(stage, repaired) AS (
    VALUES ('initial', false), ('dry_run', false), ('interrupted', false),
           ('committed', true), ('repeated', true)
), holders AS (
    SELECT stage, globalid FROM stages, (SELECT * FROM current_points)
    WHERE NOT repaired OR row_id NOT IN (SELECT row_id FROM repaired_losers)
), links AS (
    SELECT stage, o.row_id,
           coalesce(if(repaired, survivor_globalid, NULL), o.parentglobalid) AS parent
    FROM current_occupations o LEFT JOIN repaired_losers l ON l.globalid = o.parentglobalid, stages
), orphaned AS (
    SELECT links.* FROM links ANTI JOIN holders h ON h.stage = links.stage AND globalid = parent
)
SELECT stage,
       (SELECT count(*) FROM holders h WHERE h.stage = s.stage) AS points,
       (SELECT count(*) FROM links l WHERE l.stage = s.stage) AS occupations,
       (SELECT count(DISTINCT parent) FROM links l WHERE l.stage = s.stage) AS parents,
       (SELECT count(*) FROM orphaned o WHERE o.stage = s.stage) AS orphans
FROM stages s
