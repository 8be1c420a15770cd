SELECT sec_id, TRY_CAST(sec_id AS INTEGER) AS sec_number, CAST(sum(grade) AS DOUBLE) / count(grade) AS mean_grade,
       row_number() OVER (ORDER BY sec_number, sec_id) AS numeric_position,
       row_number() OVER (ORDER BY sec_id) AS text_position
FROM takes
WHERE regexp_full_match(sec_id, ' *[0-9]{1,4} *') AND sec_number > 2
GROUP BY sec_id
HAVING sum(grade) > 6 * count(grade)
