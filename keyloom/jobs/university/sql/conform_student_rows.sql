WITH typed AS (
    SELECT student_id,
           CASE WHEN length(student_name) <= 40 THEN student_name END AS student_name,
           CASE WHEN length(country_id) <= 2 THEN rpad(country_id, 2, ' ') END AS country_id,
           CASE WHEN regexp_full_match(dni, ' *[0-9]{1,9} *') THEN TRY_CAST(dni AS BIGINT) END AS dni,
           CASE WHEN regexp_full_match(enrolled_on, ' *((19|20)\d\d-\d\d-\d\d|\d\d/\d\d/(19|20)\d\d) *')
                THEN try_strptime(trim(enrolled_on, ' '), ['%Y-%m-%d', '%d/%m/%Y'])::DATE
           END AS enrolled_on,
           CASE WHEN regexp_full_match(credits_earned, ' *-?[0-9]+(\.[0-9]+)? *')
                 AND NOT regexp_matches(credits_earned, '^ *-?0*([1-9][0-9]{3}|999\.9[5-9])')
                THEN round(regexp_extract(credits_earned, '-?[0-9]+(\.[0-9]{1,2})?')::DECIMAL(6, 2), 1)
           END::DECIMAL(4, 1) AS credits_earned
    FROM student
)
SELECT typed.*,
       list_filter([
           CASE WHEN typed.student_name IS NULL AND raw.student_name IS NOT NULL THEN 'student_name' END,
           CASE WHEN typed.country_id IS NULL AND raw.country_id IS NOT NULL THEN 'country_id' END,
           CASE WHEN typed.dni IS NULL AND raw.dni IS NOT NULL THEN 'dni' END,
           CASE WHEN typed.enrolled_on IS NULL AND raw.enrolled_on IS NOT NULL THEN 'enrolled_on' END,
           CASE WHEN typed.credits_earned IS NULL AND raw.credits_earned IS NOT NULL THEN 'credits_earned' END
       ], lambda problem: problem IS NOT NULL) AS problems
FROM typed JOIN student raw USING (student_id)
