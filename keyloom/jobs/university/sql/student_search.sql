SELECT student_name, dept_name
FROM student
WHERE phone LIKE '456%'
  AND country_id <> 'XB'
  AND (instructor_id IS NULL
       OR regexp_full_match(credits_earned, ' *0*(([6-9][0-9]|1[01][0-9])(\.[0-9]+)?|120(\.0+)?) *'))
