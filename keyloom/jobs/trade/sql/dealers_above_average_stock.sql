WITH totals AS (
    SELECT l_suppkey, CAST(sum(TRY_CAST(l_quantity AS DECIMAL(18, 2))) AS DECIMAL(28, 2)) AS total_units
    FROM lineitem
    WHERE l_suppkey IS NOT NULL
    GROUP BY l_suppkey
)
SELECT s_suppkey, s_name, s_nationkey, total_units
FROM supplier JOIN totals ON l_suppkey = s_suppkey
WHERE total_units * (SELECT count(total_units) FROM totals) > (SELECT sum(total_units) FROM totals)
