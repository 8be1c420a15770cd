WITH needed AS (
    SELECT student_id, course_id, min(sec_year) AS first_year, prereq_id
    FROM takes JOIN (SELECT course_id, unnest(prereq_ids) AS prereq_id FROM course) USING (course_id)
    WHERE student_id IS NOT NULL AND sec_year IS NOT NULL AND prereq_id IS NOT NULL
    GROUP BY student_id, course_id, prereq_id
), checked AS (
    SELECT *, (
        SELECT min(sec_year) FROM takes
        WHERE takes.student_id = needed.student_id AND takes.course_id = prereq_id AND grade >= 5
    ) AS passed_year
    FROM needed
)
SELECT * FROM checked WHERE (passed_year <= first_year) IS NOT TRUE
