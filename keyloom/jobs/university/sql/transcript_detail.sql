SELECT student_id, student_name, course_id, sec_id, semester, sec_year, grade, title, dept_building,
       teaches.instructor_id, instructor_name
FROM takes
JOIN teaches USING (course_id, sec_id, semester, sec_year)
JOIN student USING (student_id)
JOIN course USING (course_id)
JOIN department ON department.dept_name = course.dept_name
JOIN instructor ON instructor.instructor_id = teaches.instructor_id
