SELECT student_id, student_name
FROM student
WHERE NOT EXISTS (
    SELECT 1 FROM takes JOIN course USING (course_id)
    WHERE takes.student_id = student.student_id AND grade < 5 AND course_type = 'Compulsory'
)
