SELECT p.row_id, p.objectid, p.nome_ponto, c.project_key AS suggested_projeto,
       c.row_id AS source_row_id,
       abs(epoch_us(c.created_date) - epoch_us(p.created_date)) // 1000000 AS gap_seconds
FROM current_points p
LEFT JOIN current_points c
  ON c.created_user = p.created_user AND c.project_key <> ''
 AND c.created_date IS NOT NULL AND p.created_date IS NOT NULL
WHERE coalesce(p.project_key, '') = ''
QUALIFY row_number() OVER (
    PARTITION BY p.row_id
    ORDER BY abs(epoch_us(c.created_date) - epoch_us(p.created_date)), c.created_date, c.row_id) = 1
