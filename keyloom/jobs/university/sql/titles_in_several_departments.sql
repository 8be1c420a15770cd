SELECT course_id, title, dept_name
FROM course own
WHERE EXISTS (SELECT 1 FROM course other WHERE other.title = own.title AND other.dept_name <> own.dept_name)
