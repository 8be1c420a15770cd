WITH compulsory AS (
    SELECT course_id, dept_name FROM course WHERE course_type = 'Compulsory' AND dept_name IS NOT NULL
), passes AS (
    SELECT DISTINCT student_id, course_id, true AS passed FROM takes WHERE grade >= 5
), started AS (
    SELECT DISTINCT student_id, dept_name FROM passes JOIN compulsory USING (course_id)
)
SELECT student_id, student_name, started.dept_name, count(*) AS n_courses
FROM started
JOIN compulsory USING (dept_name)
LEFT JOIN passes USING (student_id, course_id)
JOIN student USING (student_id)
GROUP BY student_id, student_name, started.dept_name
HAVING count(passed) = count(*)
