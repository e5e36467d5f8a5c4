SELECT trim(h.projeto, ' ') AS projeto, upper(trim(h.nome_ponto, ' ')) AS nome_ponto,
       count(*) AS stored_rows, count(DISTINCT c.globalid) AS current_ids,
       if(current_ids > 1, 'duplicate', 'history') AS kind
FROM bases_history h LEFT JOIN current_points c USING (row_id)
WHERE h.projeto IS NOT NULL AND h.nome_ponto IS NOT NULL
GROUP BY 1, 2 HAVING count(*) > 1
