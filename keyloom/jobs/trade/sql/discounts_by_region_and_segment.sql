WITH cells AS (
    SELECT r_regionkey, unnest((SELECT list(DISTINCT c_mktsegment) FROM customer)) AS c_mktsegment FROM region
), purchases AS (
    SELECT n_regionkey AS r_regionkey, c_mktsegment, l_orderkey, TRY_CAST(l_discount AS DECIMAL(18, 2)) AS discount
    FROM lineitem
    JOIN orders ON o_orderkey = l_orderkey
    JOIN customer ON c_custkey = o_custkey
    JOIN supplier ON s_suppkey = l_suppkey
    JOIN nation ON n_nationkey = s_nationkey
)
SELECT r_regionkey, c_mktsegment, count(l_orderkey) AS n_purchases,
       min(discount) AS min_discount, max(discount) AS max_discount
FROM cells LEFT JOIN purchases USING (r_regionkey, c_mktsegment)
WHERE c_mktsegment IS NOT NULL
GROUP BY r_regionkey, c_mktsegment
