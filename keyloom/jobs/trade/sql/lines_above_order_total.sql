SELECT *, line_price::DECIMAL(19, 2) - order_total AS excess
FROM (
    SELECT l_orderkey, l_linenumber, TRY_CAST(l_extendedprice AS DECIMAL(18, 2)) AS line_price,
           (SELECT TRY_CAST(o_totalprice AS DECIMAL(18, 2)) FROM orders WHERE o_orderkey = l_orderkey) AS order_total
    FROM lineitem
)
WHERE line_price > order_total
