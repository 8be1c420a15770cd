SELECT student_id, student_name
FROM student
WHERE student_id IN (
    SELECT student_id FROM takes
    EXCEPT
    SELECT student_id FROM takes JOIN course USING (course_id) WHERE course_type <> 'Compulsory'
)
