WITH instructors AS (
    SELECT instructor_id FROM instructor WHERE dept_name IS NULL OR dept_name IN (SELECT dept_name FROM department)
), courses AS (
    SELECT course_id FROM course WHERE dept_name IS NULL OR dept_name IN (SELECT dept_name FROM department)
), students AS (
    SELECT student_id
    FROM student
    WHERE (dept_name IS NULL OR dept_name IN (SELECT dept_name FROM department))
      AND (instructor_id IS NULL OR instructor_id IN (FROM instructors))
), counts (table_name, rows_in, rows_loaded) AS (
    SELECT 'department', count(*), count(*) FROM department
    UNION ALL SELECT 'project', count(*), count(*) FROM project
    UNION ALL SELECT 'instructor', (SELECT count(*) FROM instructor), count(*) FROM instructors
    UNION ALL SELECT 'course', (SELECT count(*) FROM course), count(*) FROM courses
    UNION ALL SELECT 'student', (SELECT count(*) FROM student), count(*) FROM students
    UNION ALL
    SELECT 'participates', (SELECT count(*) FROM participates), count(DISTINCT (project_id, instructor_id))
    FROM participates JOIN project USING (project_id) JOIN instructors USING (instructor_id)
    UNION ALL
    SELECT 'teaches', (SELECT count(*) FROM teaches),
           count(DISTINCT (instructor_id, course_id, sec_id, semester, sec_year))
    FROM teaches JOIN instructors USING (instructor_id) JOIN courses USING (course_id)
    WHERE sec_id IS NOT NULL AND semester IS NOT NULL AND sec_year IS NOT NULL
    UNION ALL
    SELECT 'takes', (SELECT count(*) FROM takes), count(DISTINCT (student_id, course_id, sec_id, semester, sec_year))
    FROM takes JOIN students USING (student_id) JOIN courses USING (course_id)
    WHERE sec_id IS NOT NULL AND semester IS NOT NULL AND sec_year IS NOT NULL
)
SELECT *, rows_in - rows_loaded AS rows_rejected FROM counts
