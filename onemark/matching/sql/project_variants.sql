WITH projects AS (
    SELECT project_key, count(*) AS n, list(nullif(name_key, '')) AS names
    FROM current_points WHERE project_key <> '' GROUP BY project_key
)
SELECT b.project_key AS base_projeto, v.project_key AS variant_projeto,
       b.n AS base_points, v.n AS variant_points,
       list_unique(list_intersect(b.names, v.names))::BIGINT AS shared_names
FROM projects b JOIN projects v ON starts_with(v.project_key, b.project_key || ' ')
