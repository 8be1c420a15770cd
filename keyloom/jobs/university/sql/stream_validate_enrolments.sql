WITH faults AS (
    SELECT *,
           CASE WHEN student_id IS NULL OR course_id IS NULL OR sec_id IS NULL OR semester IS NULL
                     OR sec_year IS NULL THEN 'null_key'
                WHEN student_id NOT IN (SELECT student_id FROM student) THEN 'unknown_student'
                WHEN course_id NOT IN (SELECT course_id FROM course) THEN 'unknown_course'
                WHEN grade < 0 OR grade > 10 THEN 'bad_grade'
           END AS fault
    FROM takes
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY student_id, course_id, sec_id, semester, sec_year, fault) AS arrival
    FROM faults
)
SELECT sec_year, coalesce(fault, if(arrival = 1, 'loaded', 'repeated_key')) AS verdict, count(*) AS n_rows
FROM numbered
GROUP BY sec_year, verdict
