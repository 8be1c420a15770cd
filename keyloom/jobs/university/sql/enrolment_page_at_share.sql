SELECT row_number() OVER (
           ORDER BY grade DESC, student_id, course_id, sec_id, semester, sec_year, recorded_at
       ) AS list_position, *
FROM takes
QUALIFY list_position > count(*) OVER () // 2
    AND rank() OVER (ORDER BY grade DESC, student_id) <= count(*) OVER () // 2 + 100
