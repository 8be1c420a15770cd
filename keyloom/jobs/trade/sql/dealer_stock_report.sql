SELECT l_suppkey,
       CAST(sum(TRY_CAST(l_quantity AS DECIMAL(18, 2))) AS DECIMAL(28, 2)) AS total_units,
       concat('pcifc= ', l_suppkey, ' total = ', total_units) AS line
FROM lineitem
WHERE l_suppkey IS NOT NULL
GROUP BY l_suppkey
