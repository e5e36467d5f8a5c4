SELECT 'bases' AS table_name, row_id, objectid, globalid, projeto, nome_ponto, created_date,
       NULL AS parentglobalid, NULL AS undone_parentglobalid
FROM repaired_losers
UNION ALL
SELECT 'occupations', o.row_id, o.objectid, o.globalid, NULL, NULL, o.created_date,
       o.parentglobalid, survivor_globalid
FROM current_occupations o JOIN repaired_losers l ON l.globalid = o.parentglobalid
WHERE o.parentglobalid <> survivor_globalid
