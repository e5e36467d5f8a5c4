SELECT rule_id, project_key AS projeto, name_key AS nome_ponto, count(row_id) AS matches
FROM alias_pairs LEFT JOIN current_points USING (project_key, name_key)
GROUP BY rule_id, project_key, name_key
