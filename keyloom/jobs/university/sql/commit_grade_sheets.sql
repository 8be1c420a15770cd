WITH entries AS (
    SELECT DISTINCT *,
           (student_id IN (SELECT student_id FROM student)
            AND course_id IN (SELECT course_id FROM course)
            AND sec_id IS NOT NULL AND semester IS NOT NULL AND sec_year IS NOT NULL
            AND coalesce(grade, 0) BETWEEN 0 AND 10) IS TRUE AS is_valid
    FROM takes
)
SELECT course_id, sec_id, semester, sec_year, count(*) AS n_rows,
       bool_and(is_valid) AND count(DISTINCT student_id) = count(*) AS is_committed,
       if(is_committed, n_rows, 0) AS rows_published
FROM entries
GROUP BY course_id, sec_id, semester, sec_year
