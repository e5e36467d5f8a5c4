SELECT rule_id, m.row_id AS base_row_id, m.objectid AS base_objectid, m.globalid AS base_globalid,
       projeto AS projeto_atual, nome_ponto AS ponto_atual, m.created_date,
       c.row_id AS ocupacao_row_id, c.objectid AS ocupacao_objectid,
       c.globalid AS ocupacao_globalid, parentglobalid,
       CASE WHEN m.row_id = survivor_row_id THEN 'MANTER ESTA BASE'
            WHEN m.globalid = survivor_globalid THEN 'REMOVER REGISTRO FISICO REPETIDO'
            WHEN children = 0 THEN 'ERRO: BASE SEM OCUPACAO'
            ELSE 'CONVERTER EM OCUPACAO DA BASE MANTIDA' END AS acao
FROM alias_members m LEFT JOIN current_occupations c ON parentglobalid = m.globalid
