SELECT project_id, instructor_id, first(extra_payment ORDER BY request_id DESC) AS extra_payment,
       max(request_id) AS last_request_id, count(DISTINCT request_id) AS n_requests
FROM participates
JOIN project USING (project_id)
JOIN instructor USING (instructor_id)
WHERE pr_status = 'Active' AND salary < 70000
GROUP BY project_id, instructor_id
