SELECT rule_id, project_key AS projeto, name_key AS nome_ponto, count(*) AS points,
       count(*) FILTER (globalid <> survivor_globalid) AS losers,
       bool_or(row_id = survivor_row_id) AS has_survivor,
       coalesce(bool_or(project_key = upper(trim(canonical_project, ' '))
                        AND name_key = upper(trim(canonical_point, ' '))), false) AS is_canonical
FROM pattern_members JOIN pattern_rules USING (rule_id)
GROUP BY rule_id, project_key, name_key
