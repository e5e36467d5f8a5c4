-- The rows of the four photo tables.
SELECT 'pano' AS kind, * FROM photos_pano
UNION ALL SELECT 'bolha', * FROM photos_bolha
UNION ALL SELECT 'altura', * FROM photos_altura
UNION ALL SELECT 'croqui', * FROM photos_croqui
