WITH RECURSIVE feed AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY instructor_id ORDER BY change_id) AS step,
           new_row.dept_name IS NOT NULL AND new_row.dept_name NOT IN (SELECT dept_name FROM department) AS is_unknown,
           instructor_id IN (
               SELECT instructor_id FROM teaches
               UNION SELECT instructor_id FROM student
               UNION SELECT manager_id FROM department
           ) AS is_referenced
    FROM (SELECT DISTINCT change_id, instructor_id, op, new_row FROM instructor_changes)
), replayed AS (
    SELECT 0::BIGINT AS step, NULL::BIGINT AS change_id, feed.instructor_id, NULL::VARCHAR AS verdict,
           CASE WHEN instructor.instructor_id IS NOT NULL THEN struct_pack(instructor_name, dept_name, salary) END AS held
    FROM feed LEFT JOIN instructor ON instructor.instructor_id = feed.instructor_id
    WHERE feed.step = 1
    UNION ALL
    SELECT step, change_id, instructor_id, outcome,
           CASE WHEN outcome <> 'applied' THEN held WHEN op <> 'delete' THEN new_row END
    FROM (
        SELECT feed.*, held,
               CASE WHEN NOT (op = 'delete' OR op IN ('insert', 'update') AND new_row IS NOT NULL) THEN 'malformed'
                    WHEN op = 'insert' AND held IS NOT NULL THEN 'repeated_key'
                    WHEN op <> 'insert' AND held IS NULL THEN 'no_row'
                    WHEN op <> 'delete' AND is_unknown THEN 'unknown_department'
                    WHEN op = 'delete' AND is_referenced THEN 'still_referenced'
                    ELSE 'applied' END AS outcome
        FROM replayed JOIN feed ON feed.instructor_id = replayed.instructor_id AND feed.step = replayed.step + 1
    )
)
SELECT change_id, instructor_id, verdict, held IS NOT NULL AS on_staff, held.instructor_name, held.dept_name, held.salary
FROM replayed
WHERE step > 0
