WITH required AS (
    SELECT prereq_id FROM (SELECT course_id, unnest(prereq_ids) AS prereq_id FROM course)
    WHERE prereq_id <> course_id
), candidates AS (
    SELECT course_id,
           list_filter([
               CASE WHEN course_id IN (FROM required) THEN 'course' END,
               CASE WHEN course_id IN (SELECT course_id FROM takes) THEN 'takes' END,
               CASE WHEN course_id IN (SELECT course_id FROM teaches) THEN 'teaches' END
           ], lambda referrer: referrer IS NOT NULL) AS referenced_by
    FROM course
    WHERE course_type = 'Free'
)
SELECT course_id, len(referenced_by) = 0 AS deleted, referenced_by FROM candidates
