SELECT course_id, sec_id, semester, sec_year, count(*) AS n_rows, count(grade) AS n_graded,
       count(DISTINCT student_id) AS n_students, min(grade) AS min_grade, max(grade) AS max_grade
FROM takes
GROUP BY course_id, sec_id, semester, sec_year
