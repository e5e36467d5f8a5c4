SELECT project_key AS projeto, loose_name, list(name_key ORDER BY name_key) AS spellings,
       first(name_key ORDER BY n DESC, name_key) AS canonical_point, sum(n)::BIGINT AS points
FROM (
    SELECT project_key, name_key, count(*) AS n,
           regexp_replace(strip_accents(name_key), '[^\pL\p{Nd}]', '', 'g') AS loose_name
    FROM current_points GROUP BY project_key, name_key
)
WHERE project_key IS NOT NULL AND loose_name <> ''
GROUP BY project_key, loose_name HAVING count(*) > 1
