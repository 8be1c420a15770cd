WITH assignments AS (
    SELECT instructor_id, count(*) OVER (PARTITION BY course_id, sec_id, semester, sec_year) AS n_teachers
    FROM (SELECT DISTINCT * FROM teaches WHERE COLUMNS(*) IS NOT NULL)
)
SELECT instructor_id, instructor_name,
       count(*) FILTER (n_teachers = 1) AS n_sole, count(*) FILTER (n_teachers > 1) AS n_joint
FROM instructor JOIN assignments USING (instructor_id)
GROUP BY instructor_id, instructor_name
HAVING n_sole > 0 AND n_joint > 0
