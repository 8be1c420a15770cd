WITH priced AS (
    SELECT p_partkey, p_name, TRY_CAST(p_retailprice AS DECIMAL(18, 2)) AS price FROM part WHERE price IS NOT NULL
)
SELECT 'cheapest' AS extreme, * FROM priced WHERE price <= ALL (SELECT price FROM priced)
UNION ALL
SELECT 'dearest', * FROM priced WHERE price >= ALL (SELECT price FROM priced)
