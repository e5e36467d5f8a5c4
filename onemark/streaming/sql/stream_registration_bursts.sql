WITH marked AS (
    SELECT *, created_date > lag(created_date) OVER (PARTITION BY project_key, name_key
                                                     ORDER BY seniority) + INTERVAL 10 MINUTE
               AS after_pause
    FROM duplicate_members WHERE created_date IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY project_key, name_key
                                                  ORDER BY seniority) AS burst
    FROM marked
)
SELECT project_key AS projeto, name_key AS nome_ponto, min(created_date) AS burst_start,
       max(created_date) AS burst_end, count(DISTINCT objectid) AS records
FROM numbered GROUP BY project_key, name_key, burst HAVING records > 1
