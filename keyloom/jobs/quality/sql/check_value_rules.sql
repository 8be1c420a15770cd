SELECT 'grade_range' AS rule_name, student_id::VARCHAR AS row_key, grade::VARCHAR AS bad_value
FROM takes WHERE grade < 0 OR grade > 10
UNION ALL
SELECT 'salary_sign', instructor_id::VARCHAR, salary::VARCHAR FROM instructor WHERE salary < 0
UNION ALL
SELECT 'volume_sign', numred_envia::VARCHAR, volumen::VARCHAR FROM envia_energia WHERE volumen < 0
UNION ALL
SELECT 'course_type_list', course_id, course_type
FROM course WHERE course_type NOT IN ('Compulsory', 'Elective', 'Free')
UNION ALL
SELECT 'band_order', dept_name, min_salary::VARCHAR FROM department WHERE min_salary > max_salary
