SELECT student_id, dni, CAST(sum(grade) AS DOUBLE) / count(grade) AS mean_grade
FROM student JOIN takes USING (student_id)
WHERE dni > '10.000.000'
GROUP BY student_id, dni
HAVING sum(grade) >= 5 * count(grade)
