SELECT project_id,
       if(updated, 'Active', pr_status) AS pr_status,
       if(updated AND pr_status = 'Paused', pr_duration + 1, pr_duration) AS pr_duration,
       updated
FROM (SELECT *, (pr_status IN ('Planned', 'Paused') AND pr_duration BETWEEN 1 AND 3) IS TRUE AS updated FROM project)
