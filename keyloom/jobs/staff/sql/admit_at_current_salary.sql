WITH paid AS (
    SELECT request_id, project_id, request.instructor_id,
           CASE WHEN change.op IS NULL THEN instructor.salary WHEN change.op <> 'delete' THEN new_row.salary END AS salary
    FROM (SELECT DISTINCT * FROM participates) request
    LEFT JOIN instructor ON instructor.instructor_id = request.instructor_id
    LEFT JOIN (
        FROM instructor_changes WHERE op = 'delete' OR op IN ('insert', 'update') AND new_row IS NOT NULL
    ) change ON change.instructor_id = request.instructor_id AND changed_at <= requested_at
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT request_id, project_id, instructor_id, salary,
       (pr_status = 'Active' AND salary < 70000) IS TRUE AS admitted,
       CASE WHEN NOT admitted THEN -20001 END AS error_code,
       CASE WHEN NOT admitted THEN 'No se permite la participación en este proyecto' END AS error_message
FROM paid LEFT JOIN project USING (project_id)
