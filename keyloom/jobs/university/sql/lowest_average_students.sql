WITH worst AS (
    SELECT sum(grade) AS total, count(grade) AS n
    FROM takes
    WHERE sec_year = 2023 AND grade IS NOT NULL
    GROUP BY student_id, semester, sec_id
    ORDER BY avg(grade)
    LIMIT 1
), means AS (
    SELECT student_id, sum(grade) AS total, count(grade) AS n,
           sign(total) * (((abs(total) * 200)::BIGINT + n) // (2 * n)) AS hundredths
    FROM takes
    WHERE grade IS NOT NULL
    GROUP BY student_id
)
SELECT student_id, student_name, CAST(total AS DOUBLE) / n AS mean_grade,
       concat('Nombre del estudiante: ', student_name, ' cuyo id: ', student_id,
              ' tiene una nota media de: ', hundredths * 0.01) AS line
FROM student JOIN means USING (student_id)
WHERE total * (SELECT n FROM worst) <= (SELECT total FROM worst) * n
  AND dept_name IN (SELECT dept_name FROM course WHERE course_type = 'Compulsory')
  AND dept_name IN (SELECT dept_name FROM course WHERE course_type = 'Elective')
