SELECT s_suppkey, s_name, s_nationkey, sum(units)::DECIMAL(28, 2) AS total_units, avg(units) AS mean_units
FROM supplier
JOIN (SELECT l_suppkey, TRY_CAST(l_quantity AS DECIMAL(18, 2)) AS units FROM lineitem) ON l_suppkey = s_suppkey
GROUP BY s_suppkey, s_name, s_nationkey
HAVING sum(units) BETWEEN 100 AND 15000 AND sum(units) > 10 * count(units)
