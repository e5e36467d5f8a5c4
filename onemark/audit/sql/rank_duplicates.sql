SELECT * FROM ranked_points
WHERE quantidade > 1
ORDER BY projeto NULLS LAST, nome_ponto NULLS LAST, ordem
