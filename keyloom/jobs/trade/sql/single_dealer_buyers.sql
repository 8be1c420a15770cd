SELECT c_custkey, c_name, any_value(l_suppkey) AS s_suppkey
FROM customer
JOIN orders ON o_custkey = c_custkey
JOIN lineitem ON l_orderkey = o_orderkey
WHERE o_orderpriority = '1-URGENT'
GROUP BY c_custkey, c_name
HAVING count(DISTINCT l_suppkey) = 1
