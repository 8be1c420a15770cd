WITH staffed AS (
    SELECT dept_name, count(*) AS n_staff FROM instructor JOIN department USING (dept_name) GROUP BY dept_name
)
SELECT 'under_three' AS category, * FROM staffed WHERE n_staff < 3
UNION ALL
SELECT 'most', * FROM staffed WHERE n_staff >= ALL (SELECT n_staff FROM staffed)
UNION ALL
SELECT 'fewest', * FROM staffed WHERE n_staff <= ALL (SELECT n_staff FROM staffed)
