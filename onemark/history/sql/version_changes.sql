SELECT row_id, column_name, objectid, gdb_from_date AS changed_at,
       lag(new_value) OVER in_time AS old_value, new_value
FROM (
    SELECT *, unnest(['projeto', 'nome_ponto', 'local_ponto', 'tipo_ponto']) AS column_name,
           unnest([projeto, nome_ponto, local_ponto, tipo_ponto]) AS new_value
    FROM bases_history WHERE gdb_from_date IS NOT NULL
)
WINDOW in_time AS (PARTITION BY objectid, column_name ORDER BY gdb_from_date, row_id)
QUALIFY row_number() OVER in_time > 1 AND old_value IS DISTINCT FROM new_value
