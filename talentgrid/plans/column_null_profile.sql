-- Nulls and sentinel values (-1 or 'Null') per column of the three registered tables.
SELECT 'departments' AS table_name, 'id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE id IS NULL) AS nulls, count(*) FILTER (WHERE id = -1) AS sentinels FROM departments
UNION ALL SELECT 'departments', 'department', count(*),
       count(*) FILTER (WHERE department IS NULL), count(*) FILTER (WHERE department = 'Null') FROM departments
UNION ALL SELECT 'jobs', 'id', count(*),
       count(*) FILTER (WHERE id IS NULL), count(*) FILTER (WHERE id = -1) FROM jobs
UNION ALL SELECT 'jobs', 'job', count(*),
       count(*) FILTER (WHERE job IS NULL), count(*) FILTER (WHERE job = 'Null') FROM jobs
UNION ALL SELECT 'hired_employees', 'id', count(*),
       count(*) FILTER (WHERE id IS NULL), count(*) FILTER (WHERE id = -1) FROM hired_employees
UNION ALL SELECT 'hired_employees', 'name', count(*),
       count(*) FILTER (WHERE name IS NULL), count(*) FILTER (WHERE name = 'Null') FROM hired_employees
UNION ALL SELECT 'hired_employees', 'datetime', count(*),
       count(*) FILTER (WHERE datetime IS NULL), count(*) FILTER (WHERE datetime = 'Null') FROM hired_employees
UNION ALL SELECT 'hired_employees', 'department_id', count(*),
       count(*) FILTER (WHERE department_id IS NULL), count(*) FILTER (WHERE department_id = -1) FROM hired_employees
UNION ALL SELECT 'hired_employees', 'job_id', count(*),
       count(*) FILTER (WHERE job_id IS NULL), count(*) FILTER (WHERE job_id = -1) FROM hired_employees
