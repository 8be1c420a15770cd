SELECT 'PROF' AS compared_job, instructor_id, salary
FROM instructor WHERE salary > ALL (SELECT salary FROM instructor WHERE job_id = 'PROF')
UNION ALL
SELECT 'VISIT', instructor_id, salary
FROM instructor WHERE salary > ALL (SELECT salary FROM instructor WHERE job_id = 'VISIT')
UNION ALL
SELECT 'DEAN', instructor_id, salary
FROM instructor WHERE salary > ALL (SELECT salary FROM instructor WHERE job_id = 'DEAN')
