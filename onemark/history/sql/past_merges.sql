SELECT from_globalid, to_globalid,
       if(from_globalid IN (SELECT globalid FROM current_points), 'correction', 'merge') AS kind,
       count(DISTINCT objectid) AS occupations,
       min(gdb_from_date) AS first_moved_at, max(gdb_from_date) AS last_moved_at
FROM parent_changes GROUP BY from_globalid, to_globalid
