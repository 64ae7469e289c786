-- hired_employees with exact repeated rows removed.
SELECT DISTINCT id, name, datetime, department_id, job_id FROM hired_employees
