SELECT *, count(*) AS copies FROM (
    SELECT 'bases' AS table_name, row_id AS row_ref, globalid, NULL AS parent_id,
           'childless' AS problem
    FROM counted_points WHERE children = 0
    UNION ALL
    SELECT 'occupations', o.row_id, o.globalid, o.parentglobalid, 'orphan'
    FROM current_occupations o ANTI JOIN current_points p ON p.globalid = o.parentglobalid
    UNION ALL
    SELECT 'photos_' || kind, f.objectid, f.globalid, f.parentglobalid, 'orphan'
    FROM all_photos f ANTI JOIN current_occupations o ON o.globalid = f.parentglobalid
    UNION ALL
    SELECT 'attachments', attachment_id, NULL, rel_globalid, 'orphan'
    FROM attachments ANTI JOIN all_photos f ON f.globalid = rel_globalid
)
GROUP BY ALL
