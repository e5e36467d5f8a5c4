SELECT p.row_id AS base_row_id, p.objectid AS base_objectid, p.globalid AS base_globalid,
       projeto, nome_ponto, c.row_id AS ocupacao_row_id, c.objectid AS ocupacao_objectid,
       c.globalid AS ocupacao_globalid, parentglobalid,
       coalesce(pano, 0) AS fotos_pano, coalesce(bolha, 0) AS fotos_bolha,
       coalesce(altura, 0) AS fotos_altura, coalesce(croqui, 0) AS fotos_croqui
FROM current_points p LEFT JOIN photographed_occupations c ON parentglobalid = p.globalid
