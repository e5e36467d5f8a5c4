-- Current occupations with their photos per kind.
SELECT o.row_id, o.objectid, o.globalid, o.parentglobalid,
       count(*) FILTER (f.kind = 'pano') AS pano,
       count(*) FILTER (f.kind = 'bolha') AS bolha,
       count(*) FILTER (f.kind = 'altura') AS altura,
       count(*) FILTER (f.kind = 'croqui') AS croqui
FROM current_occupations o
LEFT JOIN all_photos f ON f.parentglobalid = o.globalid
GROUP BY ALL
