SELECT compared_job, instructor_id, salary
FROM (SELECT unnest(['PROF', 'VISIT', 'DEAN']) AS compared_job, instructor_id, salary FROM instructor)
WHERE salary > ANY (SELECT holder.salary FROM instructor holder WHERE holder.job_id = compared_job)
