WITH stock AS (
    SELECT l_suppkey, TRY_CAST(l_quantity AS DECIMAL(18, 2)) AS units FROM lineitem
), means AS (
    SELECT l_suppkey, sum(units) AS total, count(*) AS n
    FROM stock
    WHERE l_suppkey IS NOT NULL AND units IS NOT NULL
    GROUP BY l_suppkey
)
SELECT s_suppkey, s_name, s_nationkey, CAST(total AS DOUBLE) / n AS mean_units
FROM supplier JOIN means own ON l_suppkey = s_suppkey
WHERE NOT EXISTS (SELECT 1 FROM means other WHERE other.total * own.n > own.total * other.n)
