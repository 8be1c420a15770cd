WITH held (relationship, left_value, right_value) AS (
    SELECT 'heads', manager_id::VARCHAR, dept_name FROM department
    UNION SELECT 'advises', instructor_id::VARCHAR, student_id::VARCHAR FROM student
    UNION SELECT 'offered_by', course_id, dept_name FROM course
    UNION SELECT 'takes', student_id::VARCHAR, course_id FROM takes
    UNION SELECT 'teaches', instructor_id::VARCHAR, course_id FROM teaches
), pairs AS (
    SELECT relationship,
           count(*) OVER (PARTITION BY relationship, left_value) AS rights,
           count(*) OVER (PARTITION BY relationship, right_value) AS lefts
    FROM held
    WHERE left_value IS NOT NULL AND right_value IS NOT NULL
)
SELECT relationship, count(rights) AS n_pairs,
       coalesce(max(rights), 0) AS max_rights, coalesce(max(lefts), 0) AS max_lefts,
       CASE WHEN max_rights > 1 AND max_lefts > 1 THEN 'N:N'
            WHEN max_rights > 1 THEN '1:N'
            WHEN max_lefts > 1 THEN 'N:1'
            ELSE '1:1'
       END AS kind
FROM (SELECT unnest(['heads', 'advises', 'offered_by', 'takes', 'teaches']) AS relationship)
LEFT JOIN pairs USING (relationship)
GROUP BY relationship
