-- The occupations that hold now.
SELECT * FROM occupations_history WHERE gdb_to_date::DATE = DATE '9999-12-31'
