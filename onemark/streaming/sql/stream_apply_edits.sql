SELECT e.objectid, p.* EXCLUDE (objectid, last_edit_id),
       op = 'delete' AS deleted, edit_id AS last_edit_id, edited_at, edits
FROM deciding_edits e LEFT JOIN edited_points p ON p.objectid = e.objectid
