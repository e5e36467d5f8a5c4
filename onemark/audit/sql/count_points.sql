SELECT count(*) AS quantidade
FROM current_points
WHERE trim(projeto, ' ') = '4870' AND name_key = 'SEDE 1'
