SELECT own.instructor_id, own.instructor_name, own.manager_id, manager.instructor_name AS manager_name,
       row_number() OVER (ORDER BY own.instructor_name, own.instructor_id) AS list_position
FROM instructor own LEFT JOIN instructor manager ON manager.instructor_id = own.manager_id
