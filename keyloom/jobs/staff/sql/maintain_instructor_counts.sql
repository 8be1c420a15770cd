SELECT dept_name,
       (SELECT count(*) FROM instructor WHERE instructor.dept_name = department.dept_name) AS initial_count,
       (SELECT count(*) FROM instructor WHERE instructor.dept_name = department.dept_name)
       + (SELECT count(DISTINCT change_id) FROM instructor_changes
          WHERE op IN ('insert', 'update') AND new_row.dept_name = department.dept_name)
       - (SELECT count(DISTINCT change_id) FROM instructor_changes
          WHERE op IN ('delete', 'update') AND old_row.dept_name = department.dept_name) AS numinstructors
FROM department
