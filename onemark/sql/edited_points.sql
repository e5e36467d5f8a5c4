-- One row per record that exists after the edits.
SELECT objectid, globalid, projeto, nome_ponto, local_ponto, tipo_ponto, cadastrador,
       created_date, created_user, edit_id AS last_edit_id
FROM deciding_edits
WHERE op <> 'delete'
UNION ALL
SELECT objectid, globalid, projeto, nome_ponto, local_ponto, tipo_ponto, cadastrador,
       created_date, created_user, NULL
FROM current_points
WHERE objectid NOT IN (SELECT objectid FROM deciding_edits)
QUALIFY row_id = max(row_id) OVER (PARTITION BY objectid)
