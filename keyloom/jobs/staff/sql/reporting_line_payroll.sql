WITH RECURSIVE above (subordinate, salary, superior) AS (
    SELECT instructor_id, salary, instructor_id FROM instructor
    UNION
    SELECT subordinate, above.salary, manager_id FROM above JOIN instructor ON instructor_id = superior
)
SELECT instructor_id, count(*) AS n_subordinates, CAST(sum(above.salary) AS DECIMAL(20, 2)) AS payroll
FROM above JOIN instructor ON instructor_id = superior
WHERE subordinate <> superior
GROUP BY instructor_id
