SELECT ordem, m.row_id AS base_row_id, m.objectid AS base_objectid, m.globalid AS base_globalid,
       projeto, nome_ponto, survivor_globalid AS globalid_base_mantida,
       c.row_id AS ocupacao_row_id, c.objectid AS ocupacao_objectid,
       c.globalid AS ocupacao_globalid, parentglobalid AS parentglobalid_atual,
       CASE WHEN m.row_id = survivor_row_id THEN 'MANTER ESTA BASE'
            WHEN children = 0 THEN 'ERRO: BASE DUPLICADA SEM OCUPACAO'
            ELSE 'CONVERTER ESTA BASE EM OCUPACAO DA BASE MAIS ANTIGA' END AS acao
FROM (
    SELECT *, row_number() OVER (PARTITION BY survivor_row_id ORDER BY seniority) AS ordem
    FROM duplicate_members
) m
LEFT JOIN current_occupations c ON parentglobalid = m.globalid
