WITH in_force AS (
    SELECT request_id, request.instructor_id, change_id, change.op, new_row
    FROM (SELECT DISTINCT * FROM participates) request
    LEFT JOIN (
        FROM instructor_changes WHERE op = 'delete' OR op IN ('insert', 'update') AND new_row IS NOT NULL
    ) change ON change.instructor_id = request.instructor_id AND changed_at <= requested_at
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT request_id, in_force.instructor_id, change_id,
       coalesce(op <> 'delete', instructor.instructor_id IS NOT NULL) AS on_staff,
       CASE WHEN op IS NULL THEN instructor.dept_name WHEN op <> 'delete' THEN new_row.dept_name END AS dept_name,
       CASE WHEN op IS NULL THEN instructor.salary WHEN op <> 'delete' THEN new_row.salary END AS salary
FROM in_force LEFT JOIN instructor ON instructor.instructor_id = in_force.instructor_id
