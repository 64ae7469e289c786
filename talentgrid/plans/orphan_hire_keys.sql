-- Department and job ids used by hires that match no row of their dimension table.
SELECT 'department' AS kind, h.department_id AS key_value, count(*) AS hires
FROM hired_employees h
WHERE h.department_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM departments d WHERE d.id = h.department_id)
GROUP BY h.department_id
UNION ALL
SELECT 'job' AS kind, h.job_id AS key_value, count(*) AS hires
FROM hired_employees h
WHERE h.job_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM jobs j WHERE j.id = h.job_id)
GROUP BY h.job_id
