SELECT project_key AS projeto, name_key AS nome_ponto,
       row_number() OVER (PARTITION BY survivor_row_id ORDER BY seniority) AS position,
       'Nome: ' || l.nome_ponto || ' | Projeto: ' || l.projeto || ' | ObjectID: ' || objectid
           || ' | GlobalID: ' || globalid AS entry
FROM repaired_losers l
