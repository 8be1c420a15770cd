WITH purchases AS (
    SELECT c_custkey, c_name, l_orderkey, l_partkey, l_suppkey, l_returnflag
    FROM lineitem
    JOIN orders ON o_orderkey = l_orderkey
    JOIN customer ON c_custkey = o_custkey
), top_buyers AS (
    SELECT c_custkey FROM purchases GROUP BY c_custkey ORDER BY count(l_partkey) DESC, c_custkey LIMIT 2
)
SELECT * FROM purchases WHERE c_custkey IN (SELECT c_custkey FROM top_buyers)
