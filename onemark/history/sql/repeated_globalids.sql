SELECT h.globalid, count(*) AS stored_rows, count(DISTINCT h.objectid) AS records,
       count(c.objectid) AS current_rows,
       CASE WHEN current_rows = 0 THEN 'deleted'
            WHEN current_rows = 1 THEN 'history'
            WHEN count(DISTINCT c.objectid) = 1 THEN 'copies'
            ELSE 'shared_id' END AS kind,
       first(h.row_id ORDER BY h.created_date NULLS LAST, h.objectid, h.row_id) AS first_row_id,
       current_rows > 0 AND NOT list_contains(list(c.row_id), first_row_id) AS purge_loses_current
FROM bases_history h LEFT JOIN current_points c ON c.row_id = h.row_id
WHERE h.globalid IS NOT NULL
GROUP BY h.globalid HAVING count(*) > 1
