-- Each retired id, followed from successor to successor.
WITH RECURSIVE successors AS (
    SELECT from_globalid AS globalid, to_globalid AS successor
    FROM parent_changes ANTI JOIN current_points p ON p.globalid = from_globalid
    QUALIFY row_number() OVER (
        PARTITION BY from_globalid ORDER BY gdb_from_date DESC, row_id DESC) = 1
), walks AS (
    SELECT globalid, successor AS reached, [globalid] AS path FROM successors
    UNION ALL
    SELECT w.globalid, s.successor, list_append(w.path, w.reached)
    FROM walks w JOIN successors s ON s.globalid = w.reached
    WHERE NOT list_contains(w.path, w.reached)
), ends AS (
    SELECT * FROM walks WHERE reached NOT IN (SELECT globalid FROM successors)
)
SELECT globalid, successor AS successor_globalid,
       CASE WHEN reached IS NULL THEN 'cycle'
            WHEN reached IN (SELECT p.globalid FROM current_points p) THEN 'resolved'
            ELSE 'dead_end' END AS status,
       reached AS final_globalid, len(path) AS hops
FROM successors LEFT JOIN ends USING (globalid)
