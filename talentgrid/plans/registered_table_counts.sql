-- Row, distinct-id and null-id counts of each registered table.
SELECT 'departments' AS table_name, count(*) AS rows, count(DISTINCT id) AS distinct_ids,
       count(*) FILTER (WHERE id IS NULL) AS null_ids FROM departments
UNION ALL SELECT 'jobs', count(*), count(DISTINCT id), count(*) FILTER (WHERE id IS NULL) FROM jobs
UNION ALL SELECT 'hired_employees', count(*), count(DISTINCT id), count(*) FILTER (WHERE id IS NULL) FROM hired_employees
