SELECT student_id, max(grade) AS max_grade, CAST(sum(grade) AS DOUBLE) / count(grade) AS mean_grade,
       max(grade) * count(grade) >= 1.2 * sum(grade) AS wide_spread
FROM takes
WHERE student_id IS NOT NULL
GROUP BY student_id
HAVING max(grade) * count(grade) >= 1.1 * sum(grade)
