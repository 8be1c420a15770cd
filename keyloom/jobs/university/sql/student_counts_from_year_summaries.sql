WITH known AS (
    FROM takes WHERE student_id IS NOT NULL AND course_id IS NOT NULL AND sec_year IS NOT NULL
), members AS (
    SELECT course_id, sec_year, student_id FROM known UNION SELECT NULL, sec_year, student_id FROM known
)
SELECT asked.course_id, asked.sec_year,
       count(DISTINCT student_id) FILTER (members.sec_year = asked.sec_year) AS n_students,
       count(DISTINCT student_id) AS n_students_to_date
FROM (SELECT DISTINCT course_id, sec_year FROM members) asked
JOIN members ON members.course_id IS NOT DISTINCT FROM asked.course_id AND members.sec_year <= asked.sec_year
GROUP BY ALL
