SELECT dept_name, dept_building, manager_id
FROM department
WHERE NOT EXISTS (SELECT 1 FROM instructor WHERE instructor.dept_name = department.dept_name AND job_id = 'PROF')
