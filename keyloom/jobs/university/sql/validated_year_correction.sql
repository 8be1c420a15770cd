WITH stored AS (
    SELECT student_id, course_id, sec_id, semester, sec_year, max(grade) FILTER (grade BETWEEN 0 AND 10) AS grade
    FROM takes
    WHERE student_id IS NOT NULL AND course_id IS NOT NULL AND sec_id IS NOT NULL AND semester IS NOT NULL
        AND sec_year IS NOT NULL
    GROUP BY ALL
), moved AS (
    SELECT *, count(*) OVER (PARTITION BY student_id, course_id, sec_id, semester, new_year) > 1 AS breaks
    FROM (SELECT *, if(sec_year = 2024, 2023, sec_year) AS new_year FROM stored)
), after_move AS (
    SELECT student_id, course_id, sec_id, semester, if(is_committed, new_year, sec_year) AS sec_year, grade,
        if(breaks, ['pk'], []) AS broken_rules, is_committed
    FROM moved, (SELECT NOT bool_or(breaks) AS is_committed FROM moved)
), raised AS (
    SELECT * EXCLUDE (broken_rules, is_committed), coalesce(sec_year = 2024 AND grade > 9, false) AS breaks
    FROM after_move
), after_raise AS (
    SELECT student_id, course_id, sec_id, semester, sec_year,
        if(is_committed AND sec_year = 2024, grade + 1, grade)::DECIMAL(3, 1) AS grade,
        if(breaks, ['ck_grade'], []) AS broken_rules, is_committed
    FROM raised, (SELECT NOT bool_or(breaks) AS is_committed FROM raised)
)
SELECT 1 AS update_no, * FROM after_move
UNION ALL
SELECT 2, * FROM after_raise
UNION ALL
SELECT 3, student_id, course_id, sec_id, semester, sec_year,
    if(sec_year = 2024 AND grade IS NOT NULL, least(grade + 1, 10), grade)::DECIMAL(3, 1), [], true
FROM after_raise
