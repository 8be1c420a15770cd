SELECT c_custkey, c_name, count(*) AS n_orders, rank() OVER (ORDER BY count(*) DESC) AS buyer_rank
FROM customer JOIN orders ON o_custkey = c_custkey
GROUP BY c_custkey, c_name
QUALIFY buyer_rank <= 2
