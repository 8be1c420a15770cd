SELECT instructor.instructor_id, student_id, city FROM instructor JOIN student USING (city)
