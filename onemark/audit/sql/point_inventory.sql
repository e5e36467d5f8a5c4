WITH visits AS (
    SELECT parentglobalid AS globalid, count(*) AS n, max(created_date) AS last_occupied
    FROM current_occupations GROUP BY parentglobalid
), shots AS (
    SELECT o.parentglobalid AS globalid, kind, f.globalid AS photo
    FROM (SELECT DISTINCT parentglobalid, globalid FROM current_occupations) o
    JOIN all_photos f ON f.parentglobalid = o.globalid
), kinds AS (
    SELECT globalid, histogram(kind) AS per_kind FROM shots GROUP BY globalid
), images AS (
    SELECT globalid, count(*) AS files, sum(octet_length(image)) AS bytes
    FROM (SELECT DISTINCT globalid, photo FROM shots) JOIN attachments ON rel_globalid = photo
    GROUP BY globalid
)
SELECT row_id, globalid, projeto, nome_ponto, coalesce(n, 0) AS occupations, last_occupied,
       coalesce(per_kind['pano'], 0)::BIGINT AS fotos_pano,
       coalesce(per_kind['bolha'], 0)::BIGINT AS fotos_bolha,
       coalesce(per_kind['altura'], 0)::BIGINT AS fotos_altura,
       coalesce(per_kind['croqui'], 0)::BIGINT AS fotos_croqui,
       coalesce(files, 0) AS attachments, coalesce(bytes, 0)::BIGINT AS image_bytes
FROM current_points
LEFT JOIN visits USING (globalid) LEFT JOIN kinds USING (globalid) LEFT JOIN images USING (globalid)
