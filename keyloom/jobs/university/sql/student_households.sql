SELECT student_id, min(student_id) OVER household AS household_id, count(*) OVER household AS household_size
FROM student
WHERE address IS NOT NULL
WINDOW household AS (PARTITION BY address)
QUALIFY household_size > 1
