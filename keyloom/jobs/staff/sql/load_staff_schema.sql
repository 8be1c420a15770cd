WITH RECURSIVE all_rows AS (
    SELECT 'department' AS table_name, dept_name AS row_key FROM department
    UNION ALL SELECT 'instructor', instructor_id::VARCHAR FROM instructor
), links (table_name, row_key, parent_table, parent_key) AS (
    SELECT 'department', dept_name, 'instructor', manager_id::VARCHAR FROM department
    UNION ALL SELECT 'instructor', instructor_id::VARCHAR, 'instructor', manager_id::VARCHAR FROM instructor
    UNION ALL SELECT 'instructor', instructor_id::VARCHAR, 'department', dept_name FROM instructor
), at_fault AS (
    SELECT 'instructor', instructor_id::VARCHAR FROM instructor WHERE job_id IS NULL
    UNION ALL
    SELECT links.table_name, links.row_key
    FROM links ANTI JOIN all_rows parent ON parent.table_name = parent_table AND parent.row_key = parent_key
    WHERE parent_key IS NOT NULL
), rejected (parent_table, parent_key) AS (
    FROM at_fault
    UNION
    SELECT table_name, row_key FROM links JOIN rejected USING (parent_table, parent_key)
)
SELECT table_name, row_key, parent_key IS NULL AS is_committed
FROM all_rows LEFT JOIN rejected ON parent_table = table_name AND parent_key = row_key
