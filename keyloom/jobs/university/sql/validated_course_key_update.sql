WITH RECURSIVE steps AS (
    SELECT 0 AS update_no, course_id AS original_id, []::VARCHAR[] AS broken_rules, true AS is_committed,
           course_id, title, dept_name, course_type IS NOT DISTINCT FROM 'Free' AS is_free,
           (course_id IN (SELECT course_id FROM takes)) IS TRUE AS had_enrolments
    FROM course
    QUALIFY (title IS NULL OR count(*) OVER (PARTITION BY title) = 1)
        AND (dept_name IS NULL OR dept_name IN (SELECT dept_name FROM department))
    UNION ALL
    SELECT number, original_id, broken, is_valid, if(is_valid, new_id, course_id), if(is_valid, new_title, title),
           if(is_valid, new_department, dept_name), is_free, had_enrolments
    FROM (
        SELECT *, bool_and(broken = []) OVER () AS is_valid
        FROM (
            SELECT *, list_filter([
                       CASE WHEN count(*) OVER (PARTITION BY new_id) > 1 THEN 'pk' END,
                       CASE WHEN count(new_title) OVER (PARTITION BY new_title) > 1 THEN 'uq' END,
                       CASE WHEN new_department IS NOT NULL AND new_department NOT IN (SELECT dept_name FROM department)
                            THEN 'fk_department' END,
                       CASE WHEN is_taken AND NOT list_contains(list(new_id) OVER (), course_id) THEN 'fk_takes' END
                   ], lambda name: name IS NOT NULL) AS broken
            FROM (
                SELECT *,
                       CASE WHEN is_free AND number = 1 THEN left(course_id, -1)
                            WHEN is_free AND (number = 4 OR number = 5 AND NOT is_taken) THEN 'F-' || course_id
                            ELSE course_id END AS new_id,
                       if(is_free AND number = 2, 'Open Seminar', title) AS new_title,
                       if(is_free AND number = 3, 'Open Studies', dept_name) AS new_department
                FROM (
                    SELECT *, update_no + 1 AS number,
                           list_contains(list(original_id) FILTER (had_enrolments) OVER (), course_id) IS TRUE AS is_taken
                    FROM steps
                    WHERE update_no < 5
                )
            )
        )
    )
)
SELECT * EXCLUDE (is_free, had_enrolments) FROM steps WHERE update_no > 0
