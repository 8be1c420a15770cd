SELECT instructor_id, course_id, sec_id, semester, sec_year, dept_name, instructor_name, title
FROM teaches NATURAL JOIN instructor NATURAL JOIN course
