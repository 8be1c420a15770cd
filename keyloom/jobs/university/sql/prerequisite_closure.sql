WITH RECURSIVE direct AS (
    SELECT DISTINCT * FROM (SELECT course_id, unnest(prereq_ids) AS prereq_id FROM course)
    WHERE prereq_id IS NOT NULL
), required (course_id, prereq_id, hops) USING KEY (course_id, prereq_id) AS (
    SELECT course_id, prereq_id, 1 FROM direct
    UNION ALL
    SELECT DISTINCT chain.course_id, direct.prereq_id, chain.hops + 1
    FROM required chain
    JOIN direct ON direct.course_id = chain.prereq_id
    ANTI JOIN recurring.required known ON known.course_id = chain.course_id AND known.prereq_id = direct.prereq_id
)
SELECT course_id, prereq_id, hops FROM required
