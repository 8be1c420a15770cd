SELECT c_custkey, count(*) AS n_poorer, max(TRY_CAST(s_acctbal AS DECIMAL(18, 2))) AS nearest_balance
FROM customer
JOIN supplier ON TRY_CAST(s_acctbal AS DECIMAL(18, 2)) < TRY_CAST(c_acctbal AS DECIMAL(18, 2))
GROUP BY c_custkey
