SELECT s_suppkey, n_nationkey, (SELECT count(*) FROM customer WHERE c_nationkey = n_nationkey) AS n_customers
FROM supplier JOIN nation ON n_nationkey <> s_nationkey
