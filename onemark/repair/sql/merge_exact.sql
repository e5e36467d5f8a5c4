WITH selected AS (
    SELECT *,
           objectid <> first_value(objectid) OVER (ORDER BY seniority) AS loser,
           first_value(globalid) OVER (ORDER BY seniority) AS survivor_globalid
    FROM counted_points WHERE project_key = '4870' AND name_key = 'SEDE 1'
), verdict AS (
    SELECT CASE WHEN count(*) < 2 THEN 'too_few_rows'
                WHEN max(survivor_globalid) IS NULL THEN 'null_survivor_id'
                WHEN bool_or(loser AND children = 0) THEN 'childless_loser'
                WHEN count(DISTINCT globalid) FILTER (loser) < count(*) FILTER (loser)
                    THEN 'moved_mismatch'
                WHEN count(*) FILTER (NOT loser) > 1 THEN 'deleted_mismatch'
                ELSE 'ok' END AS status
    FROM selected
), losers AS (
    SELECT selected.* FROM selected, verdict WHERE loser AND status = 'ok'
), moved AS (
    SELECT o.* REPLACE (coalesce(l.survivor_globalid, o.parentglobalid) AS parentglobalid)
    FROM photographed_occupations o LEFT JOIN losers l ON l.globalid = o.parentglobalid
)
SELECT (SELECT status FROM verdict) AS status,
       p.row_id AS base_row_id, p.objectid AS base_objectid, p.globalid AS base_globalid,
       p.projeto, p.nome_ponto, m.row_id AS ocupacao_row_id, m.objectid AS ocupacao_objectid,
       m.globalid AS ocupacao_globalid, m.parentglobalid,
       coalesce(pano, 0) AS fotos_pano, coalesce(bolha, 0) AS fotos_bolha,
       coalesce(altura, 0) AS fotos_altura, coalesce(croqui, 0) AS fotos_croqui
FROM selected p LEFT JOIN moved m ON m.parentglobalid = p.globalid
WHERE p.row_id NOT IN (SELECT row_id FROM losers)
