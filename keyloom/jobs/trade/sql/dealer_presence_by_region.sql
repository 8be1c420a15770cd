SELECT r_regionkey, r_name, count(DISTINCT s_suppkey) AS n_dealers, count(DISTINCT n_nationkey) AS n_nations,
       sum(TRY_CAST(l_quantity AS DECIMAL(18, 2))) AS total_units
FROM supplier
JOIN nation ON n_nationkey = s_nationkey
JOIN region ON r_regionkey = n_regionkey
LEFT JOIN lineitem ON l_suppkey = s_suppkey
GROUP BY r_regionkey, r_name
