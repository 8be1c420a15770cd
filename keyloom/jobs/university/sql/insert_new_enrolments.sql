WITH stored AS (
    SELECT * FROM takes WHERE recorded_at < TIMESTAMP '2024-01-01 00:00:00'
)
SELECT *
FROM takes ANTI JOIN stored USING (student_id, course_id, sec_id, semester, sec_year)
WHERE student_id IS NOT NULL AND course_id IS NOT NULL AND sec_id IS NOT NULL AND semester IS NOT NULL
  AND sec_year IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY student_id, course_id, sec_id, semester, sec_year
    ORDER BY recorded_at NULLS LAST, grade NULLS LAST
)
