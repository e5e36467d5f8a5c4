-- The points that each pattern rule selects.
SELECT *,
       coalesce('id ' || globalid, 'row ' || row_id) AS claim,
       first_value(row_id) OVER by_age AS survivor_row_id,
       first_value(objectid) OVER by_age AS survivor_objectid,
       first_value(globalid) OVER by_age AS survivor_globalid
FROM (
    SELECT DISTINCT rule_id, p.*
    FROM usable_patterns JOIN counted_points p
      ON lower(trim(projeto, ' ')) LIKE project_pattern ESCAPE '\'
     AND lower(trim(nome_ponto, ' ')) LIKE name_pattern ESCAPE '\'
)
WINDOW by_age AS (PARTITION BY rule_id ORDER BY seniority)
