WITH purchases AS (
    SELECT o_custkey, l_returnflag
    FROM orders
    JOIN lineitem ON l_orderkey = o_orderkey
    JOIN supplier ON s_suppkey = l_suppkey
    JOIN nation ON n_nationkey = s_nationkey
    WHERE n_name = 'NATION_3'
)
SELECT c_custkey, c_name
FROM customer
WHERE c_custkey IN (SELECT o_custkey FROM purchases EXCEPT SELECT o_custkey FROM purchases WHERE l_returnflag = 'R')
