-- Consecutive versions of an occupation with different parents.
SELECT objectid, row_id, gdb_from_date, parentglobalid AS to_globalid,
       lag(parentglobalid) OVER (PARTITION BY objectid ORDER BY gdb_from_date, row_id)
           AS from_globalid
FROM occupations_history
WHERE gdb_from_date IS NOT NULL
QUALIFY from_globalid <> to_globalid
