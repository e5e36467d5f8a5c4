SELECT * FROM (
    SELECT trim(projeto, ' ') AS projeto, name_key AS nome_ponto, count(*) AS quantidade
    FROM duplicate_members GROUP BY ALL
)
WHERE quantidade > 1
ORDER BY 3 DESC, 1, 2
