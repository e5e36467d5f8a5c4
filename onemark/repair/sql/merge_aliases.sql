WITH selected AS (
    SELECT *,
           first_value(row_id) OVER (ORDER BY seniority) AS survivor_row_id,
           first_value(globalid) OVER (ORDER BY seniority) AS survivor_globalid
    FROM counted_points
    WHERE project_key IN ('4870', '4870 B') AND name_key IN ('SEDE 1', 'SEDE1', 'SEDE-1')
), verdict AS (
    SELECT CASE WHEN count(*) = 0 THEN 'no_match'
                WHEN count(globalid) < count(*) THEN 'null_id'
                WHEN bool_or(globalid <> survivor_globalid AND children = 0) THEN 'childless_loser'
                ELSE 'ok' END AS status
    FROM selected
), merged AS (
    SELECT DISTINCT globalid, survivor_row_id, survivor_globalid
    FROM selected, verdict WHERE status = 'ok'
), moved AS (
    SELECT o.* REPLACE (coalesce(m.survivor_globalid, o.parentglobalid) AS parentglobalid)
    FROM photographed_occupations o LEFT JOIN merged m ON m.globalid = o.parentglobalid
), remaining AS (
    SELECT row_id, objectid, globalid,
           if(row_id = survivor_row_id, '4870', projeto) AS projeto,
           if(row_id = survivor_row_id, 'Sede 1', nome_ponto) AS nome_ponto
    FROM current_points LEFT JOIN merged USING (globalid)
    WHERE row_id = coalesce(survivor_row_id, row_id)
)
SELECT (SELECT status FROM verdict) AS status,
       p.row_id AS base_row_id, p.objectid AS base_objectid, p.globalid AS base_globalid,
       p.projeto, p.nome_ponto, m.row_id AS ocupacao_row_id, m.objectid AS ocupacao_objectid,
       m.globalid AS ocupacao_globalid, m.parentglobalid,
       coalesce(pano, 0) AS fotos_pano, coalesce(bolha, 0) AS fotos_bolha,
       coalesce(altura, 0) AS fotos_altura, coalesce(croqui, 0) AS fotos_croqui
FROM remaining p LEFT JOIN moved m ON m.parentglobalid = p.globalid
WHERE trim(p.projeto, ' ') = '4870' AND upper(trim(p.nome_ponto, ' ')) = 'SEDE 1'
