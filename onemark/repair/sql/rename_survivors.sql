SELECT row_id, objectid, globalid,
       if(rule_id IS NULL, projeto, canonical_project) AS projeto,
       if(rule_id IS NULL, nome_ponto, canonical_point) AS nome_ponto,
       local_ponto, tipo_ponto, cadastrador, created_date, created_user, rule_id
FROM current_points LEFT JOIN pattern_verdicts ON globalid = survivor_globalid AND status = 'ok'
WHERE row_id NOT IN (SELECT row_id FROM pattern_losers)
