SELECT 'all_students' AS list_name, instructor_id
FROM teaches WHERE instructor_id NOT IN (SELECT instructor_id FROM student)
UNION
SELECT 'advised_students', instructor_id
FROM teaches WHERE instructor_id NOT IN (SELECT instructor_id FROM student WHERE instructor_id IS NOT NULL)
UNION
SELECT 'country_zz', instructor_id
FROM teaches WHERE instructor_id NOT IN (SELECT instructor_id FROM student WHERE country_id = 'ZZ')
