WITH participations AS (
    SELECT * FROM participates
    QUALIFY row_number() OVER (PARTITION BY project_id, instructor_id ORDER BY request_id DESC) = 1
), masters AS (
    SELECT instructor_id, instructor_name,
           concat('INSTRUCTOR: ', instructor_id, ' / ', instructor_name, ' / ', count(*), ' / ',
                  sum(extra_payment)) AS line
    FROM instructor
    JOIN participations USING (instructor_id)
    JOIN project USING (project_id)
    WHERE pr_duration > 1
      AND instructor_id NOT IN (SELECT instructor_id FROM student WHERE instructor_id IS NOT NULL)
    GROUP BY instructor_id, instructor_name
), lines AS (
    SELECT instructor_id, instructor_name, NULL AS course_id, line FROM masters
    UNION ALL
    SELECT instructor_id, instructor_name, course_id,
           concat('--SECTION: ', dept_name, ' - ', dept_building, ' - ', course_id, ' - ', title, ' - ',
                  sec_id, ' - ', semester, ' - ', sec_year)
    FROM masters
    JOIN (SELECT DISTINCT * FROM teaches) USING (instructor_id)
    JOIN course USING (course_id)
    JOIN department USING (dept_name)
    WHERE course_id IN (SELECT unnest(prereq_ids) FROM course)
)
SELECT row_number() OVER (
           ORDER BY instructor_name DESC NULLS LAST, instructor_id, course_id DESC NULLS FIRST, line
       ) AS line_no,
       instructor_id, line
FROM lines
