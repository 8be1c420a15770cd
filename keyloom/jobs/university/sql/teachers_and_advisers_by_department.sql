WITH teaching AS (
    SELECT dept_name, instructor_id FROM teaches JOIN course USING (course_id)
), advising AS (
    SELECT dept_name, instructor_id FROM student
), involved AS (
    SELECT *, 'both' AS involvement FROM (FROM teaching INTERSECT FROM advising)
    UNION ALL SELECT *, 'teaches_only' FROM (FROM teaching EXCEPT FROM advising)
    UNION ALL SELECT *, 'advises_only' FROM (FROM advising EXCEPT FROM teaching)
)
SELECT involved.dept_name, instructor_id, instructor_name, involvement
FROM involved JOIN department USING (dept_name) JOIN instructor USING (instructor_id)
