SELECT instructor_id, instructor_name,
       row_number() OVER (ORDER BY instructor_name NULLS LAST, instructor_id) AS list_position
FROM instructor
WHERE instructor_id IN (
    SELECT instructor_id FROM teaches JOIN course USING (course_id) WHERE course.dept_name = 'General Studies'
    UNION
    SELECT instructor_id FROM participates JOIN project USING (project_id) WHERE pr_status = 'Active'
)
