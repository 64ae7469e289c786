-- Hire rows per department id and quarter, compared with the previous calendar quarter.
WITH h AS (
  SELECT *,
         CASE WHEN datetime IS NULL OR datetime = 'Null' THEN NULL
              ELSE CAST(regexp_replace(datetime, '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP)
         END AS t
  FROM hired_employees
),
c AS (
  SELECT department_id, CAST(year(t) AS INTEGER) AS year, CAST(quarter(t) AS INTEGER) AS quarter, count(*) AS hires
  FROM h WHERE t IS NOT NULL AND department_id IS NOT NULL
  GROUP BY department_id, year(t), quarter(t)
)
SELECT c.department_id, c.year, c.quarter, c.hires,
       coalesce(p.hires, 0) AS previous_hires,
       c.hires - coalesce(p.hires, 0) AS change
FROM c LEFT JOIN c p
  ON p.department_id = c.department_id
 AND p.year * 4 + p.quarter = c.year * 4 + c.quarter - 1
