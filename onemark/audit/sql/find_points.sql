SELECT row_id, objectid, globalid, projeto, nome_ponto, created_date, created_user
FROM current_points
WHERE contains(projeto, '4870') AND contains(lower(nome_ponto), 'rn 12')
ORDER BY seniority
