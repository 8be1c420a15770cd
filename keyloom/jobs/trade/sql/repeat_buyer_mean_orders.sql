SELECT c_custkey, c_name, count(*) AS n_orders, avg(TRY_CAST(o_totalprice AS DECIMAL(18, 2))) AS mean_order
FROM customer JOIN orders ON o_custkey = c_custkey
WHERE c_mktsegment = 'BUILDING'
GROUP BY c_custkey, c_name
HAVING count(*) >= 2
