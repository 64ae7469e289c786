-- Whole hired_employees rows stored more than once.
SELECT id, name, datetime, department_id, job_id, count(*) AS copies
FROM hired_employees
GROUP BY id, name, datetime, department_id, job_id
HAVING count(*) >= 2
