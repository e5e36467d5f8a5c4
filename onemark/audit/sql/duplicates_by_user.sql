SELECT p.created_user, count(*) AS points, count(original.row_id) AS duplicates,
       count(*) FILTER (original.created_user = p.created_user) AS own_duplicates,
       duplicates / count(*) AS duplicate_rate
FROM current_points p
LEFT JOIN duplicate_members m ON m.row_id = p.row_id AND m.row_id <> survivor_row_id
LEFT JOIN current_points original ON original.row_id = survivor_row_id
GROUP BY p.created_user
