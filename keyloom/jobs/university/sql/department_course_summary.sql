SELECT dept_name, course_type, count(*) AS n_enrolments, count(DISTINCT course_id) AS n_courses,
       count(DISTINCT student_id) AS n_students, sum(credits)::BIGINT AS total_credits,
       total_credits / nullif(n_students, 0) AS credits_per_student
FROM takes JOIN course USING (course_id)
GROUP BY dept_name, course_type
