-- The members of every group of two or more points with one match key.
SELECT *,
       first_value(row_id) OVER by_age AS survivor_row_id,
       first_value(objectid) OVER by_age AS survivor_objectid,
       first_value(globalid) OVER by_age AS survivor_globalid
FROM counted_points
WHERE project_key IS NOT NULL AND name_key IS NOT NULL
WINDOW by_age AS (PARTITION BY project_key, name_key ORDER BY seniority)
QUALIFY count(*) OVER (PARTITION BY project_key, name_key) > 1
