SELECT p.project_key AS projeto, count(*) AS points,
       count(*) FILTER (coalesce(p.name_key, '') = '') AS unnamed,
       count(*) - count(p.globalid) AS without_id,
       count(*) - count(p.created_date) AS undated,
       count(*) FILTER (p.children = 0) AS childless,
       count(*) FILTER (row_id = survivor_row_id) AS duplicate_groups,
       count(*) FILTER (row_id <> survivor_row_id) AS surplus,
       surplus / count(*) AS duplicate_rate
FROM counted_points p LEFT JOIN duplicate_members USING (row_id)
GROUP BY p.project_key
