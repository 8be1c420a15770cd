WITH pay AS (
    SELECT dept_name, sum(salary) AS total, count(*) AS n, min(salary) AS lowest_salary
    FROM instructor JOIN department USING (dept_name)
    WHERE salary IS NOT NULL
    GROUP BY dept_name
)
SELECT dept_name, CAST(total AS DOUBLE) / n AS mean_salary, lowest_salary
FROM pay own
WHERE NOT EXISTS (SELECT 1 FROM pay other WHERE other.total * own.n > own.total * other.n)
