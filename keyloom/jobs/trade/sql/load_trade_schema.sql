WITH nations AS (
    SELECT n_nationkey FROM nation WHERE n_regionkey IS NULL OR n_regionkey IN (SELECT r_regionkey FROM region)
), customers AS (
    SELECT c_custkey
    FROM customer
    WHERE (c_nationkey IS NULL OR c_nationkey IN (FROM nations)) AND (abs(c_acctbal) < 1e16) IS NOT FALSE
), suppliers AS (
    SELECT s_suppkey
    FROM supplier
    WHERE (s_nationkey IS NULL OR s_nationkey IN (FROM nations)) AND (abs(s_acctbal) < 1e16) IS NOT FALSE
), parts AS (
    SELECT p_partkey FROM part WHERE (abs(p_retailprice) < 1e16) IS NOT FALSE
), valid_orders AS (
    SELECT o_orderkey
    FROM orders
    WHERE (o_custkey IS NULL OR o_custkey IN (FROM customers)) AND (abs(o_totalprice) < 1e16) IS NOT FALSE
), lines AS (
    SELECT DISTINCT l_orderkey, l_linenumber
    FROM lineitem
    WHERE l_linenumber IS NOT NULL
      AND l_orderkey IN (FROM valid_orders)
      AND (l_partkey IS NULL OR l_partkey IN (FROM parts))
      AND (l_suppkey IS NULL OR l_suppkey IN (FROM suppliers))
      AND (greatest(abs(l_quantity), abs(l_extendedprice), abs(l_discount), abs(l_tax)) < 1e16) IS NOT FALSE
), counts (table_name, rows_in, rows_loaded) AS (
    SELECT 'region', count(*), count(*) FROM region
    UNION ALL SELECT 'nation', (SELECT count(*) FROM nation), count(*) FROM nations
    UNION ALL SELECT 'customer', (SELECT count(*) FROM customer), count(*) FROM customers
    UNION ALL SELECT 'supplier', (SELECT count(*) FROM supplier), count(*) FROM suppliers
    UNION ALL SELECT 'part', (SELECT count(*) FROM part), count(*) FROM parts
    UNION ALL SELECT 'orders', (SELECT count(*) FROM orders), count(*) FROM valid_orders
    UNION ALL SELECT 'lineitem', (SELECT count(*) FROM lineitem), count(*) FROM lines
)
SELECT *, rows_in - rows_loaded AS rows_rejected FROM counts
