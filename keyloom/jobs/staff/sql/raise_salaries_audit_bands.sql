WITH chosen AS (
    SELECT *, EXISTS (
        SELECT 1 FROM teaches JOIN course USING (course_id)
        WHERE teaches.instructor_id = instructor.instructor_id AND course_type = 'Elective'
    ) AS raised
    FROM instructor
), published AS (
    SELECT instructor_id, dept_name, raised,
           CAST(CASE WHEN raised THEN round(salary * 1.15, 2) ELSE salary END AS DECIMAL(12, 2)) AS salary
    FROM chosen
)
SELECT instructor_id, raised, salary, min_salary, max_salary,
       (salary < min_salary OR salary > max_salary) IS TRUE AS outside_band
FROM published LEFT JOIN department USING (dept_name)
