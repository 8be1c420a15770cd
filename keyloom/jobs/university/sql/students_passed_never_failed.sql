SELECT student_id, student_name
FROM student
WHERE student_id IN (
    SELECT student_id FROM takes WHERE grade >= 5 EXCEPT SELECT student_id FROM takes WHERE grade < 5
)
