-- Department and job ids that occur on more than one dimension row.
SELECT 'departments' AS table_name, id, count(*) AS rows, count(DISTINCT department) AS labels
FROM departments WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
UNION ALL
SELECT 'jobs' AS table_name, id, count(*) AS rows, count(DISTINCT job) AS labels
FROM jobs WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
