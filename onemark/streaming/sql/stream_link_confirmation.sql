SELECT p.globalid, min(p.gdb_from_date) AS registered_at,
       min(o.gdb_from_date) AS first_occupation_at,
       CASE WHEN first_occupation_at IS NULL THEN 'missing'
            WHEN first_occupation_at > registered_at + INTERVAL 1 HOUR THEN 'late'
            ELSE 'confirmed' END AS status
FROM bases_history p LEFT JOIN occupations_history o ON o.parentglobalid = p.globalid
WHERE p.globalid IS NOT NULL AND p.gdb_from_date IS NOT NULL
GROUP BY p.globalid
