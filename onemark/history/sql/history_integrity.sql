WITH stored AS (
    SELECT 'bases' AS table_name, * FROM bases_history
    UNION ALL BY NAME SELECT 'occupations' AS table_name, * FROM occupations_history
), sound AS (
    SELECT *, lag(gdb_to_date) OVER (PARTITION BY table_name, objectid
                                     ORDER BY gdb_from_date, gdb_to_date, row_id) AS previous_end
    FROM stored WHERE gdb_from_date <= gdb_to_date
)
SELECT table_name, row_id, 'several_current' AS problem, objectid
FROM stored WHERE gdb_to_date::DATE = DATE '9999-12-31'
QUALIFY count(*) OVER (PARTITION BY table_name, objectid) > 1
UNION ALL
SELECT table_name, row_id, 'missing_date', objectid
FROM stored WHERE gdb_from_date IS NULL OR gdb_to_date IS NULL
UNION ALL
SELECT table_name, row_id, 'reversed', objectid FROM stored WHERE gdb_to_date < gdb_from_date
UNION ALL
SELECT table_name, row_id, if(gdb_from_date > previous_end, 'gap', 'overlap'), objectid
FROM sound WHERE gdb_from_date <> previous_end
