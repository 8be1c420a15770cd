SELECT *
FROM takes ANTI JOIN teaches USING (course_id, sec_id, semester, sec_year)
WHERE course_id IS NOT NULL AND sec_id IS NOT NULL AND semester IS NOT NULL AND sec_year IS NOT NULL
