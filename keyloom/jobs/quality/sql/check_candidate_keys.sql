WITH held (rule_name, key_value) AS (
    SELECT 'instructor.email', email FROM instructor
    UNION ALL SELECT 'student.dni', dni FROM student
    UNION ALL SELECT 'course.title', title FROM course
)
SELECT rule_name, key_value, count(*) AS n_rows
FROM held
GROUP BY rule_name, key_value
HAVING count(key_value) > 1
