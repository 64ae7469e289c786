-- 2021 hires per department name and job title, one count per calendar quarter.
WITH h AS (
  SELECT *,
         CASE WHEN datetime IS NULL OR datetime = 'Null' THEN NULL
              ELSE CAST(regexp_replace(datetime, '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP)
         END AS t
  FROM hired_employees
)
SELECT d.department, j.job,
       count(*) FILTER (WHERE quarter(h.t) = 1) AS q1,
       count(*) FILTER (WHERE quarter(h.t) = 2) AS q2,
       count(*) FILTER (WHERE quarter(h.t) = 3) AS q3,
       count(*) FILTER (WHERE quarter(h.t) = 4) AS q4
FROM h
LEFT JOIN departments d ON h.department_id = d.id
LEFT JOIN jobs j ON h.job_id = j.id
WHERE year(h.t) = 2021
GROUP BY d.department, j.job
ORDER BY d.department ASC NULLS LAST, j.job ASC NULLS LAST
