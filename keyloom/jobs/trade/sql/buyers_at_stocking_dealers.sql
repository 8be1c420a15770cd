WITH dealers AS (
    SELECT s_suppkey
    FROM supplier
    JOIN nation ON n_nationkey = s_nationkey
    JOIN lineitem ON l_suppkey = s_suppkey
    JOIN part ON p_partkey = l_partkey
    WHERE n_name = 'NATION_3' AND p_name = 'blue ring' AND p_type = 'STANDARD'
)
SELECT DISTINCT c_custkey, c_name
FROM customer
JOIN orders ON o_custkey = c_custkey
JOIN lineitem ON l_orderkey = o_orderkey
WHERE l_suppkey IN (SELECT s_suppkey FROM dealers)
