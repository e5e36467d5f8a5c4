WITH names AS (
    SELECT project_key, name_key, regexp_replace(name_key, '[^0-9]', '', 'g') AS digits,
           count(*) AS n,
           [name_key[:i - 1] || name_key[i + 1:] FOR i IN range(1, length(name_key) + 1)] AS shorter
    FROM current_points WHERE project_key <> '' AND name_key <> ''
    GROUP BY project_key, name_key
)
SELECT project_key AS projeto, l.name_key AS left_name, r.name_key AS right_name,
       l.n AS left_points, r.n AS right_points
FROM names l JOIN names r USING (project_key, digits)
WHERE l.name_key < r.name_key
  AND (list_contains(l.shorter, r.name_key) OR list_contains(r.shorter, l.name_key)
       OR list_bool_or([pair[1] = pair[2] FOR pair IN list_zip(l.shorter, r.shorter)]))
