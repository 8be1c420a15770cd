WITH final AS (
    SELECT * FROM takes SEMI JOIN student USING (student_id) SEMI JOIN course USING (course_id)
    WHERE grade IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY student_id, course_id
        ORDER BY recorded_at DESC NULLS LAST, grade DESC, sec_year DESC NULLS LAST, semester DESC NULLS LAST,
                 sec_id DESC NULLS LAST
    ) = 1
)
SELECT student_id, course_id, grade, CAST(recorded_at AS DATE) AS graded_on,
       min(instructor_id) AS instructor_id, count(instructor_id) > 0 AS is_published
FROM final
LEFT JOIN (FROM teaches SEMI JOIN instructor USING (instructor_id)) USING (course_id, sec_id, semester, sec_year)
GROUP BY ALL
