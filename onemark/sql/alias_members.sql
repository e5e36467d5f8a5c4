-- The points that each alias rule selects.
SELECT rule_id, p.*,
       coalesce('id ' || globalid, 'row ' || row_id) AS claim,
       first_value(row_id) OVER by_age AS survivor_row_id,
       first_value(objectid) OVER by_age AS survivor_objectid,
       first_value(globalid) OVER by_age AS survivor_globalid
FROM alias_pairs JOIN counted_points p USING (project_key, name_key)
WINDOW by_age AS (PARTITION BY rule_id ORDER BY seniority)
