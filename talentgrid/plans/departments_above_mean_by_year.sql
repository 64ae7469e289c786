-- For every year, departments whose hire count exceeds that year's mean per department.
WITH h AS (
  SELECT *,
         CASE WHEN datetime IS NULL OR datetime = 'Null' THEN NULL
              ELSE CAST(regexp_replace(datetime, '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP)
         END AS t
  FROM hired_employees
),
c AS (
  SELECT CAST(year(h.t) AS INTEGER) AS year, d.id, d.department, count(h.id) AS hired
  FROM h JOIN departments d ON h.department_id = d.id
  WHERE h.t IS NOT NULL
  GROUP BY year(h.t), d.id, d.department
),
m AS (SELECT year, avg(hired) AS mean_hires FROM c GROUP BY year)
SELECT c.year, c.id, c.department, c.hired
FROM c JOIN m ON c.year = m.year
WHERE c.hired > m.mean_hires
