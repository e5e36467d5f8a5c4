SELECT edit_id, objectid, globalid, projeto, nome_ponto, edited_at AS valid_from,
       lead(edited_at) OVER (PARTITION BY objectid ORDER BY edited_at, edit_id) AS closed_at,
       closed_at IS NULL AS is_current
FROM valid_edits
QUALIFY op <> 'delete'
