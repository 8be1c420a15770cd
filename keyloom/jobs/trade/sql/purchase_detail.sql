SELECT l_orderkey, l_linenumber, c_name, p_name, s_name, n_name, r_name,
       CAST(TRY_CAST(l_extendedprice AS DECIMAL(18, 2)) AS DECIMAL(38, 2))
           * (1 - TRY_CAST(l_discount AS DECIMAL(18, 2))) AS net_amount
FROM lineitem, orders, customer, part, supplier, nation, region
WHERE o_orderkey = l_orderkey AND c_custkey = o_custkey AND p_partkey = l_partkey
  AND s_suppkey = l_suppkey AND n_nationkey = s_nationkey AND r_regionkey = n_regionkey
