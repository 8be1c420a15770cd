WITH offered AS (
    SELECT dept_name, 0 AS turn, 0::BIGINT AS numinstructors FROM department
    UNION ALL SELECT dept_name, 1, count(*) FROM instructor GROUP BY dept_name
    UNION ALL SELECT dept_name, 2, 0 FROM student
    UNION ALL SELECT dept_name, 3, NULL FROM course
)
SELECT dept_name, dept_building, manager_id, min_salary, max_salary, numinstructors
FROM offered LEFT JOIN department USING (dept_name)
WHERE dept_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY dept_name ORDER BY turn) = 1
