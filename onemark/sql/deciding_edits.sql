-- Each record's last valid edit.
SELECT *, count(*) OVER (PARTITION BY objectid) AS edits
FROM valid_edits
QUALIFY row_number() OVER (PARTITION BY objectid ORDER BY edited_at DESC, edit_id DESC) = 1
