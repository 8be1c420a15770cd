SELECT o_orderkey, o_custkey, o_orderstatus, TRY_CAST(o_totalprice AS DECIMAL(18, 2)) AS order_total
FROM orders
WHERE NOT EXISTS (SELECT 1 FROM lineitem WHERE l_orderkey = o_orderkey)
