SELECT row_number() OVER (ORDER BY student_name NULLS LAST, city DESC NULLS LAST, student_id) AS list_position,
       student_id, student_name, city, coalesce(phone, 'sin telefono') AS phone
FROM student
