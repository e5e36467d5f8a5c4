WITH selected AS (
    SELECT * FROM current_points
    WHERE (project_key = '4870' OR project_key LIKE '4870 %')
      AND regexp_full_match(lower(trim(nome_ponto, ' ')), '(?s)sede.?1')
), survivor AS (
    SELECT * FROM selected
    WHERE seniority = (SELECT min(seniority) FROM selected) AND globalid IS NOT NULL
), losers AS (
    SELECT * FROM selected WHERE globalid <> (SELECT globalid FROM survivor)
)
SELECT CASE WHEN NOT EXISTS (SELECT 1 FROM selected) THEN 'no_match'
            WHEN NOT EXISTS (SELECT 1 FROM survivor) THEN 'null_survivor_id'
            ELSE 'ok' END AS status,
       '4870' AS projeto, 'Sede 1' AS nome_ponto,
       (SELECT objectid FROM survivor) AS survivor_objectid,
       (SELECT globalid FROM survivor) AS survivor_globalid,
       coalesce(string_agg('ObjectID: ' || objectid || chr(10) || 'GlobalID: ' || globalid,
                           chr(10) || chr(10) ORDER BY seniority),
                (SELECT 'Nenhuma.' FROM survivor)) AS losers,
       count(*) AS rows_deleted,
       (SELECT count(*) FROM current_occupations
        WHERE parentglobalid IN (SELECT globalid FROM losers)) AS children_moved
FROM losers
