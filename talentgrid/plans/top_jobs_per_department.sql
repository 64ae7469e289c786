-- The three job ids with most 2021 hire rows in each department id.
WITH h AS (
  SELECT *,
         CASE WHEN datetime IS NULL OR datetime = 'Null' THEN NULL
              ELSE CAST(regexp_replace(datetime, '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP)
         END AS t
  FROM hired_employees
),
c AS (
  SELECT department_id, job_id, count(*) AS hires
  FROM h
  WHERE year(t) = 2021 AND department_id IS NOT NULL AND job_id IS NOT NULL
  GROUP BY department_id, job_id
),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY department_id ORDER BY hires DESC, job_id) AS INTEGER) AS rank
  FROM c
)
SELECT department_id, rank, job_id, hires FROM r WHERE rank <= 3
