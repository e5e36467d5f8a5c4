-- Current points with the number of occupations under their id and of points holding it.
SELECT p.*,
       (SELECT count(*) FROM current_occupations o WHERE o.parentglobalid = p.globalid) AS children,
       (SELECT count(*) FROM current_points h WHERE h.globalid = p.globalid) AS holders
FROM current_points p
