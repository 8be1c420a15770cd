WITH enrolment_keys AS (
    SELECT count(*) AS n_rows,
           student_id IS NULL OR course_id IS NULL OR sec_id IS NULL OR semester IS NULL OR sec_year IS NULL
               AS has_null
    FROM takes
    GROUP BY student_id, course_id, sec_id, semester, sec_year
)
SELECT 'department' AS table_name, 'fk_manager' AS rule_name, count(manager_id) AS violations
FROM department WHERE manager_id NOT IN (SELECT instructor_id FROM instructor)
UNION ALL
SELECT 'instructor', 'fk_department', count(dept_name) FROM instructor ANTI JOIN department USING (dept_name)
UNION ALL
SELECT 'instructor', 'fk_manager', count(manager_id)
FROM instructor WHERE manager_id NOT IN (SELECT instructor_id FROM instructor)
UNION ALL
SELECT 'instructor', 'nn_job', count(*) FROM instructor WHERE job_id IS NULL
UNION ALL
SELECT 'instructor', 'uq_email', count(*)
FROM instructor WHERE email IN (SELECT email FROM instructor GROUP BY email HAVING count(*) > 1)
UNION ALL
SELECT 'instructor', 'ck_salary', count(*) FROM instructor WHERE salary < 0
UNION ALL
SELECT 'student', 'pk', count(*)
FROM student
WHERE student_id IS NULL OR student_id IN (SELECT student_id FROM student GROUP BY student_id HAVING count(*) > 1)
UNION ALL
SELECT 'student', 'fk_adviser', count(instructor_id) FROM student ANTI JOIN instructor USING (instructor_id)
UNION ALL
SELECT 'course', 'fk_department', count(dept_name) FROM course ANTI JOIN department USING (dept_name)
UNION ALL
SELECT 'takes', 'pk', coalesce(sum(n_rows), 0)::BIGINT FROM enrolment_keys WHERE has_null OR n_rows > 1
UNION ALL
SELECT 'takes', 'fk_student', count(student_id) FROM takes ANTI JOIN student USING (student_id)
UNION ALL
SELECT 'takes', 'fk_course', count(course_id) FROM takes ANTI JOIN course USING (course_id)
UNION ALL
SELECT 'takes', 'ck_grade', count(*) FROM takes WHERE grade NOT BETWEEN 0 AND 10
