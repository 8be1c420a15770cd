WITH leavers AS (
    SELECT student_id, student_name, EXISTS (FROM takes t WHERE t.student_id = s.student_id) AS has_enrolments
    FROM student s
    WHERE NOT EXISTS (FROM takes t WHERE t.student_id = s.student_id AND (t.sec_year IS NULL OR t.sec_year >= 2020))
), first_purge AS (SELECT NOT bool_or(has_enrolments) AS is_committed FROM leavers)
SELECT 1 AS purge_no, student_id, student_name,
    if(has_enrolments, ['retained_takes.fk_student'], []) AS broken_rules, is_committed
FROM leavers, first_purge
UNION ALL
SELECT 2, student_id, student_name, [], true FROM leavers, first_purge WHERE NOT is_committed
