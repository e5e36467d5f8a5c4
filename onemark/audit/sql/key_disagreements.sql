SELECT project_key AS projeto, name_key AS nome_ponto, list(form ORDER BY form) AS project_forms,
       sum(n)::BIGINT AS members, count(*) FILTER (n = 1) AS unreported
FROM (
    SELECT project_key, name_key, trim(projeto, ' ') AS form, count(*) AS n
    FROM duplicate_members GROUP BY ALL
)
GROUP BY project_key, name_key HAVING count(*) > 1
