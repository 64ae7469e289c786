-- Departments whose 2021 hire count is strictly above the mean count per department.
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
)
SELECT id, department, hired FROM c
WHERE hired > (SELECT avg(hired) FROM c)
ORDER BY hired DESC
