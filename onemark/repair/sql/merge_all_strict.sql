WITH projects AS (
    SELECT project_key, count(*) AS duplicate_groups,
           count(*) FILTER (status <> 'ok') AS failed_groups,
           if(failed_groups = 0, sum(rows_deleted), 0)::BIGINT AS deleted,
           if(failed_groups = 0, sum(children_moved), 0)::BIGINT AS moved
    FROM duplicate_verdicts GROUP BY project_key
)
SELECT project_key AS projeto, if(failed_groups = 0, 'committed', 'cancelled') AS outcome,
       duplicate_groups, failed_groups, deleted AS rows_deleted, moved AS children_moved,
       (SELECT count(*) FROM current_points p WHERE p.project_key = projects.project_key) - deleted
           AS points_after
FROM projects
