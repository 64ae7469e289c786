-- 2021 hire rows per recorded department id and job id, one count per quarter.
WITH h AS (
  SELECT *,
         CASE WHEN datetime IS NULL OR datetime = 'Null' THEN NULL
              ELSE CAST(regexp_replace(datetime, '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP)
         END AS t
  FROM hired_employees
)
SELECT department_id, job_id,
       count(*) FILTER (WHERE quarter(t) = 1) AS q1,
       count(*) FILTER (WHERE quarter(t) = 2) AS q2,
       count(*) FILTER (WHERE quarter(t) = 3) AS q3,
       count(*) FILTER (WHERE quarter(t) = 4) AS q4
FROM h
WHERE year(t) = 2021
GROUP BY department_id, job_id
