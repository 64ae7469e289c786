-- The rows a backup of hired_employees writes: nulls replaced by -1 or 'Null'.
SELECT coalesce(id, -1) AS id, coalesce(name, 'Null') AS name, coalesce(datetime, 'Null') AS datetime,
       coalesce(department_id, -1) AS department_id, coalesce(job_id, -1) AS job_id
FROM hired_employees
