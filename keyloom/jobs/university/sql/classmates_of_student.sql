WITH anchor AS (
    SELECT min(student_id) FROM student JOIN takes USING (student_id)
)
SELECT student_id, student_name, count(DISTINCT course_id) AS n_shared
FROM student JOIN takes USING (student_id)
WHERE student_id <> (FROM anchor) AND course_id IN (SELECT course_id FROM takes WHERE student_id = (FROM anchor))
GROUP BY student_id, student_name
