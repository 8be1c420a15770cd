SELECT DISTINCT request_id, project_id, instructor_id,
       (pr_status = 'Active' AND salary < 70000) IS TRUE AS admitted,
       CASE WHEN NOT admitted THEN -20001 END AS error_code,
       CASE WHEN NOT admitted THEN 'No se permite la participación en este proyecto' END AS error_message
FROM participates
LEFT JOIN project USING (project_id)
LEFT JOIN instructor USING (instructor_id)
