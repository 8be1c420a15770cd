WITH deciding AS (
    SELECT * FROM instructor_changes
    WHERE op = 'delete' OR (op IN ('insert', 'update') AND new_row IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY instructor_id ORDER BY change_id DESC) = 1
)
SELECT instructor_id, new_row.instructor_name, new_row.dept_name, new_row.salary, change_id AS last_change_id
FROM deciding
WHERE op <> 'delete'
UNION ALL
SELECT instructor_id, instructor_name, dept_name, salary, NULL
FROM instructor ANTI JOIN deciding USING (instructor_id)
