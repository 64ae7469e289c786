-- Every reached department's 2021 hire count beside the mean, flagged when above it.
WITH h AS (
  SELECT *,
         CASE WHEN datetime IS NULL OR datetime = 'Null' THEN NULL
              ELSE CAST(regexp_replace(datetime, '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP)
         END AS t
  FROM hired_employees
),
c AS (
  SELECT d.id, d.department, count(h.id) AS hired
  FROM h JOIN departments d ON h.department_id = d.id
  WHERE year(h.t) = 2021
  GROUP BY d.id, d.department
),
m AS (SELECT avg(hired) AS mean_hires FROM c)
SELECT c.id, c.department, c.hired, m.mean_hires, c.hired > m.mean_hires AS above
FROM c, m
