SELECT trim(projeto, ' ') AS projeto, upper(trim(nome_ponto, ' ')) AS nome_ponto,
       count(*) AS quantidade
FROM edited_points e
WHERE e.projeto || e.nome_ponto IS NOT NULL
GROUP BY 1, 2 HAVING count(*) > 1
