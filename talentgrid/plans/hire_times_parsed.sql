-- Every hire row with its zone-less hire time, year and quarter.
WITH h AS (
  SELECT *,
         CASE WHEN datetime IS NULL OR datetime = 'Null' THEN NULL
              ELSE CAST(regexp_replace(datetime, '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP)
         END AS t
  FROM hired_employees
)
SELECT id, datetime, t AS hire_time,
       CAST(year(t) AS INTEGER) AS year, CAST(quarter(t) AS INTEGER) AS quarter
FROM h
