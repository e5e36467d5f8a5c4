-- Each edit that can be applied, once.
SELECT DISTINCT * FROM point_edits
WHERE op IN ('insert', 'update', 'delete') AND objectid IS NOT NULL AND edited_at IS NOT NULL
