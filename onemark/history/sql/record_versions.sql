SELECT row_id, objectid, globalid, projeto, nome_ponto, created_date, created_user,
       row_id IN (SELECT row_id FROM current_points) AS is_current
FROM bases_history
WHERE objectid = (SELECT objectid FROM bases_history GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
