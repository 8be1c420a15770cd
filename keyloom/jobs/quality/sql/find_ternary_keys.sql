WITH listed (relationship, a, b, c) AS (
    SELECT 'sale', l_suppkey::VARCHAR, o_custkey::VARCHAR, l_partkey::VARCHAR
    FROM lineitem JOIN orders ON o_orderkey = l_orderkey
    UNION SELECT 'enrolment', student_id::VARCHAR, course_id, sec_year || ' ' || semester FROM takes
    UNION SELECT 'supply', entry.nsubestacion, entry.zcodigo, numred::VARCHAR
    FROM (SELECT numred, unnest(distribuye) AS entry FROM red_distribucion)
    UNION SELECT 'advising', student_id::VARCHAR, instructor_id::VARCHAR, dept_name FROM student
), triples AS (
    SELECT *, count(*) OVER (PARTITION BY relationship, b, c) AS n_a,
           count(*) OVER (PARTITION BY relationship, a, c) AS n_b,
           count(*) OVER (PARTITION BY relationship, a, b) AS n_c
    FROM listed
    WHERE a IS NOT NULL AND b IS NOT NULL AND c IS NOT NULL
), figures AS (
    SELECT relationship, count(a) AS n_triples,
           coalesce(max(n_a), 0) AS max_a, coalesce(max(n_b), 0) AS max_b, coalesce(max(n_c), 0) AS max_c,
           count(DISTINCT a) = n_triples AS a_is_key, count(DISTINCT b) = n_triples AS b_is_key,
           count(DISTINCT c) = n_triples AS c_is_key
    FROM (VALUES ('sale'), ('enrolment'), ('supply'), ('advising')) known (relationship)
    LEFT JOIN triples USING (relationship)
    GROUP BY relationship
)
SELECT relationship, n_triples, max_a, max_b, max_c,
       concat_ws(':', if(max_a > 1, 'N', '1'), if(max_b > 1, 'N', '1'), if(max_c > 1, 'N', '1')) AS kind,
       list_filter([
           CASE WHEN a_is_key THEN 'a' END,
           CASE WHEN max_c <= 1 AND NOT (a_is_key OR b_is_key) THEN 'ab' END,
           CASE WHEN least(max_a, max_b, max_c) > 1 THEN 'abc' END,
           CASE WHEN max_b <= 1 AND NOT (a_is_key OR c_is_key) THEN 'ac' END,
           CASE WHEN b_is_key THEN 'b' END,
           CASE WHEN max_a <= 1 AND NOT (b_is_key OR c_is_key) THEN 'bc' END,
           CASE WHEN c_is_key THEN 'c' END
       ], lambda sides: sides IS NOT NULL) AS minimal_keys
FROM figures
