-- Hire rows per department id and calendar month, with a year-to-date running total.
WITH h AS (
  SELECT *,
         CASE WHEN datetime IS NULL OR datetime = 'Null' THEN NULL
              ELSE CAST(regexp_replace(datetime, '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP)
         END AS t
  FROM hired_employees
),
c AS (
  SELECT department_id, CAST(year(t) AS INTEGER) AS year, CAST(month(t) AS INTEGER) AS month, count(*) AS hires
  FROM h WHERE t IS NOT NULL
  GROUP BY department_id, year(t), month(t)
)
SELECT department_id, year, month, hires,
       CAST(sum(hires) OVER (PARTITION BY department_id, year ORDER BY month
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS year_to_date
FROM c
