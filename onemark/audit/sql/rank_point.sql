SELECT * FROM ranked_points
WHERE trim(projeto, ' ') = '4870' AND upper(trim(nome_ponto, ' ')) = 'SEDE 1'
ORDER BY ordem
