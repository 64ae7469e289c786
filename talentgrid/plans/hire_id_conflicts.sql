-- Employee ids that carry more than one distinct hired_employees row.
WITH v AS (
  SELECT id, name, datetime, department_id, job_id, count(*) AS copies
  FROM hired_employees WHERE id IS NOT NULL
  GROUP BY id, name, datetime, department_id, job_id
)
SELECT id, count(*) AS variants, CAST(sum(copies) AS BIGINT) AS rows
FROM v GROUP BY id HAVING count(*) >= 2
