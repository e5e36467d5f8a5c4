WITH repaired AS (
    SELECT survivor_row_id AS id, survivor_globalid, members
    FROM duplicate_verdicts WHERE status = 'ok'
), visits AS (
    SELECT DISTINCT survivor_row_id AS id, o.row_id, o.globalid
    FROM duplicate_members m JOIN current_occupations o ON o.parentglobalid = m.globalid
), shots AS (
    SELECT id, f.globalid
    FROM (SELECT DISTINCT id, globalid FROM visits) v
    JOIN all_photos f ON f.parentglobalid = v.globalid
), images AS (
    SELECT id FROM (SELECT DISTINCT * FROM shots) JOIN attachments ON rel_globalid = globalid
), counted AS (
    SELECT r.*,
           (SELECT count(*) FROM visits WHERE visits.id = r.id) AS visit_count,
           (SELECT count(*) FROM shots WHERE shots.id = r.id) AS shot_count,
           (SELECT count(*) FROM images WHERE images.id = r.id) AS image_count
    FROM repaired r
)
SELECT id AS survivor_row_id, survivor_globalid,
       members AS points_before, 1::BIGINT AS points_after,
       visit_count AS occupations_before, visit_count AS occupations_after,
       shot_count AS photos_before, shot_count AS photos_after,
       image_count AS attachments_before, image_count AS attachments_after
FROM counted
