WITH stock AS (
    SELECT s_suppkey, CAST(sum(TRY_CAST(l_quantity AS DECIMAL(18, 2))) AS DECIMAL(28, 2)) AS units
    FROM supplier JOIN lineitem ON l_suppkey = s_suppkey
    GROUP BY s_suppkey
)
SELECT DISTINCT c_custkey, c_name, c_mktsegment, units AS top_stock
FROM stock
JOIN lineitem ON l_suppkey = s_suppkey
JOIN orders ON o_orderkey = l_orderkey
JOIN customer ON c_custkey = o_custkey
WHERE units = (SELECT max(units) FROM stock)
