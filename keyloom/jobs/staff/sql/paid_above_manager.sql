SELECT own.instructor_id, own.salary, own.manager_id, manager.salary AS manager_salary,
       manager.salary - own.salary AS difference
FROM instructor own JOIN instructor manager ON manager.instructor_id = own.manager_id
WHERE own.salary > manager.salary
