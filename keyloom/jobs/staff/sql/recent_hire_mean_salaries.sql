SELECT job_id, count(*) AS n_staff, count(salary) AS n_paid,
       CAST(sum(salary) AS DOUBLE) / count(salary) AS mean_salary
FROM instructor
WHERE hire_date >= DATE '2000-01-01'
GROUP BY job_id
HAVING count(*) > 1
