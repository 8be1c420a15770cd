WITH states AS (
    SELECT instructor_id, NULL AS change_id, NULL AS changed_at, true AS present, instructor_name, dept_name, salary
    FROM instructor
    UNION
    SELECT instructor_id, change_id, changed_at, true, new_row.*
    FROM instructor_changes WHERE op IN ('insert', 'update') AND new_row IS NOT NULL
    UNION
    SELECT instructor_id, change_id, changed_at, false, NULL, NULL, NULL FROM instructor_changes WHERE op = 'delete'
), turns AS (
    SELECT * FROM states
    QUALIFY (present, instructor_name, dept_name, salary) IS DISTINCT FROM
        lag((present, instructor_name, dept_name, salary))
        OVER (PARTITION BY instructor_id ORDER BY change_id NULLS FIRST)
)
SELECT instructor_id, count(*) FILTER (present) OVER applied AS version_no, instructor_name, dept_name, salary,
       changed_at AS valid_from, lead(changed_at) OVER applied AS valid_to
FROM turns
WINDOW applied AS (PARTITION BY instructor_id ORDER BY change_id NULLS FIRST)
QUALIFY present
