SELECT student.student_id, student_name, count(takes.student_id) AS n_enrolments, avg(grade) AS mean_grade
FROM student LEFT JOIN takes ON takes.student_id = student.student_id
GROUP BY ALL
