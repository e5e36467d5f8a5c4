SELECT survivor_row_id, survivor_objectid, survivor_globalid, s.projeto, s.nome_ponto,
       string_agg('Nome: ' || l.nome_ponto || ' | Projeto: ' || l.projeto || ' | ObjectID: '
                  || l.objectid || ' | GlobalID: ' || l.globalid, chr(10) ORDER BY l.seniority)
           AS losers,
       count(*) AS rows_deleted, sum(children)::BIGINT AS children_moved
FROM repaired_losers l JOIN current_points s ON s.row_id = survivor_row_id
GROUP BY ALL
