-- Current points numbered by age within their report key, in which nulls are equal.
SELECT row_id, objectid, globalid, projeto, nome_ponto, local_ponto, tipo_ponto, cadastrador,
       created_date, created_user,
       count(*) OVER by_age AS quantidade,
       row_number() OVER by_age AS ordem,
       first_value(globalid) OVER by_age AS globalid_base_mantida
FROM current_points
WINDOW by_age AS (PARTITION BY trim(projeto, ' '), name_key ORDER BY seniority
                  ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
