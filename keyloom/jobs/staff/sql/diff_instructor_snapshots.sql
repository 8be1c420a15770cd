WITH last_changes AS (
    SELECT * FROM instructor_changes
    QUALIFY row_number() OVER (PARTITION BY instructor_id ORDER BY change_id DESC) = 1
), year_end AS (
    SELECT instructor_id, instructor_name, dept_name, salary
    FROM instructor ANTI JOIN last_changes USING (instructor_id)
    UNION ALL
    SELECT instructor_id, new_row.* FROM last_changes WHERE new_row IS NOT NULL
)
SELECT coalesce(earlier.instructor_id, later.instructor_id) AS instructor_id,
       CASE WHEN earlier.instructor_id IS NULL THEN 'insert'
            WHEN later.instructor_id IS NULL THEN 'delete'
            ELSE 'update'
       END AS op,
       earlier.instructor_name AS old_name, earlier.dept_name AS old_dept_name, earlier.salary AS old_salary,
       later.instructor_name AS new_name, later.dept_name AS new_dept_name, later.salary AS new_salary
FROM instructor earlier FULL JOIN year_end later ON earlier.instructor_id = later.instructor_id
WHERE op <> 'update' OR old_name IS DISTINCT FROM new_name OR old_dept_name IS DISTINCT FROM new_dept_name
   OR old_salary IS DISTINCT FROM new_salary
