WITH taken AS (
    SELECT course_id, title, count(*) AS n FROM course JOIN takes USING (course_id) GROUP BY course_id, title
), found (lookup_name, n, course_id, title) AS (
    SELECT 'most_taken', count(*), min(course_id), min(title) FROM taken WHERE n >= ALL (SELECT n FROM taken)
    UNION ALL
    SELECT 'closing_seminar', count(*), min(course_id), min(title) FROM course WHERE title = 'Closing Seminar'
    UNION ALL
    SELECT 'opening_gala', count(*), min(course_id), min(title) FROM course WHERE title = 'Opening Gala'
)
SELECT lookup_name, CASE n WHEN 0 THEN 'no_data_found' WHEN 1 THEN 'ok' ELSE 'too_many_rows' END AS outcome,
       if(n = 1, course_id, NULL) AS course_id, if(n = 1, title, NULL) AS title
FROM found
