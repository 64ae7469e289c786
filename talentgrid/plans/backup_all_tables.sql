-- Per registered table: rows backed up and the integer and text nulls the backup fills.
SELECT 'departments' AS table_name, count(*) AS rows,
       count(*) FILTER (WHERE id IS NULL) AS int_nulls_filled,
       count(*) FILTER (WHERE department IS NULL) AS text_nulls_filled
FROM departments
UNION ALL
SELECT 'jobs', count(*), count(*) FILTER (WHERE id IS NULL), count(*) FILTER (WHERE job IS NULL) FROM jobs
UNION ALL
SELECT 'hired_employees', count(*),
       count(*) FILTER (WHERE id IS NULL) + count(*) FILTER (WHERE department_id IS NULL)
         + count(*) FILTER (WHERE job_id IS NULL),
       count(*) FILTER (WHERE name IS NULL) + count(*) FILTER (WHERE datetime IS NULL)
FROM hired_employees
