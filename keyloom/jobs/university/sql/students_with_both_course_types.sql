WITH passes AS (
    SELECT student_id, course_type FROM takes JOIN course USING (course_id) WHERE grade >= 5
)
SELECT student_id, student_name
FROM student
WHERE student_id IN (SELECT student_id FROM passes WHERE course_type = 'Compulsory')
  AND student_id IN (SELECT student_id FROM passes WHERE course_type = 'Elective')
