WITH RECURSIVE chains (instructor_id, chain_status, top_id, chain_depth) AS (
    SELECT instructor_id, if(manager_id IS NULL, 'complete', 'broken'), instructor_id, 0
    FROM instructor
    WHERE manager_id IS NULL OR manager_id NOT IN (SELECT instructor_id FROM instructor)
    UNION ALL
    SELECT report.instructor_id, chain_status, top_id, chain_depth + 1
    FROM chains JOIN instructor report ON report.manager_id = chains.instructor_id
)
SELECT instructor_id, coalesce(chain_status, 'loop') AS chain_status, top_id, chain_depth
FROM instructor LEFT JOIN chains USING (instructor_id)
