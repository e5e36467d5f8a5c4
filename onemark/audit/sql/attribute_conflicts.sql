WITH cells AS (
    SELECT project_key, name_key, seniority,
           unnest(['local_ponto', 'tipo_ponto', 'cadastrador']) AS column_name,
           unnest([local_ponto, tipo_ponto, cadastrador]) AS stored
    FROM duplicate_members
), compared AS (
    SELECT *, coalesce(upper(trim(stored, ' ')), '') AS own,
           first_value(stored) OVER (PARTITION BY project_key, name_key, column_name
                                     ORDER BY seniority) AS survivor_value,
           coalesce(upper(trim(survivor_value, ' ')), '') AS kept
    FROM cells
)
SELECT project_key AS projeto, name_key AS nome_ponto, column_name,
       if(kept = '', 'fillable', 'conflict') AS kind, survivor_value,
       arg_min(stored, seniority) AS first_lost_value, count(DISTINCT own) AS lost_values
FROM compared WHERE own NOT IN ('', kept)
GROUP BY ALL
