WITH deciding AS (
    SELECT * FROM instructor_changes
    WHERE op = 'delete' OR (op IN ('insert', 'update') AND new_row IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY instructor_id ORDER BY change_id DESC) = 1
), staff AS (
    SELECT new_row.dept_name FROM deciding WHERE op <> 'delete'
    UNION ALL
    SELECT dept_name FROM instructor ANTI JOIN deciding USING (instructor_id)
), counts AS (
    SELECT dept_name,
           (SELECT count(*) FROM instructor WHERE instructor.dept_name = department.dept_name)
           + (SELECT count(DISTINCT change_id) FROM instructor_changes
              WHERE op IN ('insert', 'update') AND new_row.dept_name = department.dept_name)
           - (SELECT count(DISTINCT change_id) FROM instructor_changes
              WHERE op IN ('delete', 'update') AND old_row.dept_name = department.dept_name) AS numinstructors,
           (SELECT count(*) FROM staff WHERE staff.dept_name = department.dept_name) AS recount
    FROM department
)
SELECT *, numinstructors - recount AS drift FROM counts
