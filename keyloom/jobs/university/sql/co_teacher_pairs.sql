SELECT one.instructor_id, other.instructor_id AS other_instructor_id,
       count(DISTINCT (course_id, sec_id, semester, sec_year)) AS n_sections
FROM teaches one JOIN teaches other USING (course_id, sec_id, semester, sec_year)
WHERE one.instructor_id < other.instructor_id
GROUP BY one.instructor_id, other.instructor_id
