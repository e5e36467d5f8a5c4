SELECT edited_at::DATE AS edit_day, upper(trim(projeto, ' ')) AS projeto,
       count(*) FILTER (op = 'insert') AS inserts,
       count(*) FILTER (op = 'update') AS updates,
       count(*) FILTER (op = 'delete') AS deletes,
       count(*) FILTER (received_at > edited_at + INTERVAL 1 HOUR) AS late
FROM valid_edits GROUP BY 1, 2
