WITH history AS (
    SELECT *, lag(change_id) OVER own AS previous_change_id, lag(new_row) OVER own AS left_row
    FROM (SELECT DISTINCT * FROM instructor_changes)
    WINDOW own AS (PARTITION BY instructor_id ORDER BY change_id)
), at_start AS (
    SELECT instructor_id, struct_pack(instructor_name, dept_name, salary) AS first_row FROM instructor
), linked AS (
    SELECT *, if(previous_change_id IS NULL, first_row, left_row) AS expected
    FROM history LEFT JOIN at_start USING (instructor_id)
)
SELECT change_id, instructor_id, previous_change_id,
       CASE WHEN old_row IS NOT DISTINCT FROM expected THEN 'ok'
            WHEN expected IS NULL THEN 'row_was_absent'
            WHEN old_row IS NULL THEN 'row_was_present'
            ELSE 'image_differs'
       END AS finding
FROM linked
