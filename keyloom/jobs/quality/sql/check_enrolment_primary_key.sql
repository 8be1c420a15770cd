SELECT student_id, course_id, sec_id, semester, sec_year, count(*) AS n_rows,
       if(student_id IS NULL OR course_id IS NULL OR sec_id IS NULL OR semester IS NULL OR sec_year IS NULL,
          'null_key', 'repeated') AS problem
FROM takes
GROUP BY student_id, course_id, sec_id, semester, sec_year
HAVING n_rows > 1 OR problem = 'null_key'
