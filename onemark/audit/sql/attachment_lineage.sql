WITH firsts AS (
    SELECT * FROM current_points QUALIFY seniority = min(seniority) OVER (PARTITION BY globalid)
)
SELECT DISTINCT p.globalid AS base_globalid, o.globalid AS ocupacao_globalid, kind,
       f.globalid AS foto_globalid, attachment_id, file_name, octet_length(image) AS image_bytes,
       projeto, nome_ponto
FROM attachments a
JOIN all_photos f ON f.globalid = a.rel_globalid
JOIN current_occupations o ON o.globalid = f.parentglobalid
JOIN firsts p ON p.globalid = o.parentglobalid
