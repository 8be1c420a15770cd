WITH offers AS (
    SELECT l_orderkey, l_partkey, l_suppkey, TRY_CAST(l_extendedprice AS DECIMAL(18, 2)) AS price, s_name
    FROM lineitem JOIN supplier ON s_suppkey = l_suppkey
    WHERE l_linestatus = 'O' AND TRY_CAST(l_quantity AS DECIMAL(18, 2)) > 0
)
SELECT * FROM offers WHERE price = (SELECT min(price) FROM offers)
