SELECT manager.instructor_id, manager.instructor_name, count(*) AS n_reports,
       count(*) = max(count(*)) OVER () AS has_most
FROM instructor manager JOIN instructor report ON report.manager_id = manager.instructor_id
GROUP BY manager.instructor_id, manager.instructor_name
