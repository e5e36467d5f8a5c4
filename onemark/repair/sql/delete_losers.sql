SELECT row_id, objectid, globalid, projeto, nome_ponto, local_ponto, tipo_ponto, cadastrador,
       created_date, created_user
FROM current_points ANTI JOIN repaired_losers USING (row_id)
