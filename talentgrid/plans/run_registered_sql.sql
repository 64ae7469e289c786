-- Hire rows per department name and year of the written hire date, over the registered tables.
SELECT d.department,
       CAST(substr(h.datetime, 1, 4) AS INTEGER) AS year,
       count(*) AS hires
FROM hired_employees h
JOIN departments d ON h.department_id = d.id
WHERE h.datetime IS NOT NULL AND h.datetime <> 'Null'
GROUP BY d.department, CAST(substr(h.datetime, 1, 4) AS INTEGER)
