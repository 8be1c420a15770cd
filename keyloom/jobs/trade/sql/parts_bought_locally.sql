SELECT l_partkey, count(*) AS local_purchases
FROM lineitem
JOIN orders ON o_orderkey = l_orderkey
JOIN customer ON c_custkey = o_custkey
JOIN supplier ON s_suppkey = l_suppkey AND s_nationkey = c_nationkey
WHERE l_partkey IS NOT NULL
GROUP BY l_partkey
