SELECT DISTINCT p_partkey, p_name
FROM part
JOIN lineitem ON l_partkey = p_partkey
JOIN orders ON o_orderkey = l_orderkey
JOIN customer ON c_custkey = o_custkey
JOIN nation ON n_nationkey = c_nationkey
WHERE n_name = 'NATION_3' AND c_mktsegment = 'BUILDING'
