-- The points that hold now, with their match key and their place in the order of age.
SELECT *,
       upper(trim(projeto, ' ')) AS project_key,
       upper(trim(nome_ponto, ' ')) AS name_key,
       row_number() OVER (ORDER BY created_date NULLS LAST, objectid, row_id) AS seniority
FROM bases_history
WHERE gdb_to_date::DATE = DATE '9999-12-31'
