WITH paid AS (
    SELECT instructor_id, instructor_name, salary FROM instructor WHERE salary IS NOT NULL
)
SELECT 'highest' AS side, *, rank() OVER (ORDER BY salary DESC) AS salary_rank FROM paid QUALIFY salary_rank <= 3
UNION ALL
SELECT 'lowest', *, rank() OVER (ORDER BY salary) AS salary_rank FROM paid QUALIFY salary_rank <= 2
