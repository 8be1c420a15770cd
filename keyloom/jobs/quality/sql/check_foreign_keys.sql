WITH orphans (rule_name, missing_value) AS (
    SELECT 'instructor.dept_name', dept_name FROM instructor ANTI JOIN department USING (dept_name)
    UNION ALL
    SELECT 'student.dept_name', dept_name FROM student ANTI JOIN department USING (dept_name)
    UNION ALL
    SELECT 'department.manager_id', manager_id::VARCHAR
    FROM department WHERE manager_id NOT IN (SELECT instructor_id FROM instructor)
    UNION ALL
    SELECT 'instructor.manager_id', manager_id::VARCHAR
    FROM instructor WHERE manager_id NOT IN (SELECT instructor_id FROM instructor)
    UNION ALL
    SELECT 'student.instructor_id', instructor_id::VARCHAR FROM student ANTI JOIN instructor USING (instructor_id)
    UNION ALL
    SELECT 'takes.student_id', student_id::VARCHAR FROM takes ANTI JOIN student USING (student_id)
    UNION ALL
    SELECT 'takes.course_id', course_id FROM takes ANTI JOIN course USING (course_id)
)
SELECT rule_name, missing_value, count(*) AS n_rows
FROM orphans
WHERE missing_value IS NOT NULL
GROUP BY rule_name, missing_value
