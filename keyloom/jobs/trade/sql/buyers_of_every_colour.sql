WITH purchases AS (
    SELECT o_custkey, split_part(p_name, ' ', 1) AS colour
    FROM orders
    JOIN lineitem ON l_orderkey = o_orderkey
    JOIN part ON p_partkey = l_partkey
)
SELECT c_custkey, c_name
FROM customer
WHERE EXISTS (SELECT 1 FROM purchases WHERE o_custkey = c_custkey AND colour = 'blue')
  AND EXISTS (SELECT 1 FROM purchases WHERE o_custkey = c_custkey AND colour = 'red')
