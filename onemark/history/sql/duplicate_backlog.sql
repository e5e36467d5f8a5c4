WITH months AS (
    SELECT unnest(generate_series(TIMESTAMP '2021-02-01', TIMESTAMP '2026-01-01', INTERVAL 1 MONTH))
        AS moment
), holding AS (
    SELECT moment, objectid,
           upper(trim(projeto, ' ')) AS project_key, upper(trim(nome_ponto, ' ')) AS name_key
    FROM months JOIN bases_history ON gdb_from_date <= moment AND gdb_to_date > moment
), duplicated AS (
    SELECT moment, count(DISTINCT objectid) AS records
    FROM holding WHERE project_key IS NOT NULL AND name_key IS NOT NULL
    GROUP BY moment, project_key, name_key HAVING records > 1
)
SELECT m.moment::DATE AS as_of,
       (SELECT count(DISTINCT objectid) FROM holding h WHERE h.moment = m.moment) AS points,
       count(records) AS duplicate_groups, coalesce(sum(records - 1), 0)::BIGINT AS surplus
FROM months m LEFT JOIN duplicated d ON d.moment = m.moment
GROUP BY m.moment
