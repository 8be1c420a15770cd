SELECT row_number() OVER (
           ORDER BY grade DESC NULLS LAST, student_id NULLS LAST, course_id NULLS LAST, sec_id NULLS LAST,
                    semester NULLS LAST, sec_year NULLS LAST, recorded_at NULLS LAST
       ) AS list_position,
       *
FROM takes
QUALIFY list_position BETWEEN 2 AND 3 OR list_position BETWEEN 1001 AND 1100
