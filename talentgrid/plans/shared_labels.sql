-- Department names and job titles held by several ids.
SELECT 'departments' AS table_name, department AS label, count(DISTINCT id) AS ids
FROM departments WHERE id IS NOT NULL AND department IS NOT NULL
GROUP BY department HAVING count(DISTINCT id) >= 2
UNION ALL
SELECT 'jobs' AS table_name, job AS label, count(DISTINCT id) AS ids
FROM jobs WHERE id IS NOT NULL AND job IS NOT NULL
GROUP BY job HAVING count(DISTINCT id) >= 2
