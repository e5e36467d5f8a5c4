SELECT * EXCLUDE (gdb_to_date) FROM bases_history WHERE gdb_to_date::DATE = DATE '9999-12-31'
