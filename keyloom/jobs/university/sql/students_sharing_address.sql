SELECT one.student_id, other.student_id AS other_student_id, address
FROM student one JOIN student other USING (address)
WHERE one.student_id <> other.student_id
