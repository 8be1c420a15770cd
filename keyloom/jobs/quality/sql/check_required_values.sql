SELECT *,
       list_filter([
           CASE WHEN student_id IS NULL THEN 'student_id' END,
           CASE WHEN course_id IS NULL THEN 'course_id' END,
           CASE WHEN sec_id IS NULL THEN 'sec_id' END,
           CASE WHEN semester IS NULL THEN 'semester' END,
           CASE WHEN sec_year IS NULL THEN 'sec_year' END,
           CASE WHEN recorded_at IS NULL THEN 'recorded_at' END
       ], lambda name: name IS NOT NULL) AS missing_columns
FROM takes
WHERE len(missing_columns) > 0
