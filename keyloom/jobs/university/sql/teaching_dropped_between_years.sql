SELECT instructor_id, course_id FROM teaches WHERE sec_year = 2023
EXCEPT
SELECT instructor_id, course_id FROM teaches WHERE sec_year = 2024
