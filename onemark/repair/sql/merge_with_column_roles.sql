WITH parts AS (
    SELECT upper(trim(p_brand, ' ')) AS brand, upper(trim(p_name, ' ')) AS name, p_partkey,
           p_partkey > min(p_partkey) OVER (PARTITION BY brand, name) AS loser,
           (SELECT count(*) FROM lineitem WHERE l_partkey = p_partkey) AS children
    FROM part WHERE p_brand IS NOT NULL AND p_name IS NOT NULL
)
SELECT brand AS p_brand, name AS p_name,
       if(bool_or(loser AND children = 0), 'childless_loser', 'ok') AS status,
       count(*) AS members, min(p_partkey) AS survivor_id,
       if(status = 'ok', count(*) - 1, 0) AS rows_deleted,
       if(status = 'ok', sum(children) FILTER (loser), 0)::BIGINT AS children_moved
FROM parts GROUP BY brand, name HAVING count(*) > 1
