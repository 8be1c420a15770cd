SELECT p_partkey, p_name, TRY_CAST(p_retailprice AS DECIMAL(18, 2)) AS price,
       sum(TRY_CAST(l_quantity AS DECIMAL(18, 2)))::DECIMAL(28, 2) AS units, price * units AS revenue
FROM part JOIN lineitem ON l_partkey = p_partkey
GROUP BY p_partkey, p_name, price
HAVING units BETWEEN 200 AND 5000
