SELECT o.row_id, o.objectid, o.globalid,
       coalesce(survivor_globalid, o.parentglobalid) AS parentglobalid, o.created_date,
       coalesce(survivor_globalid <> o.parentglobalid, false) AS changed
FROM current_occupations o LEFT JOIN repaired_losers l ON l.globalid = o.parentglobalid
