-- Job ids holding at least 1% of all hire rows that name a job, with exact row counts.
WITH c AS (SELECT job_id, count(*) AS hires FROM hired_employees WHERE job_id IS NOT NULL GROUP BY job_id)
SELECT job_id, hires FROM c WHERE hires >= 0.01 * (SELECT sum(hires) FROM c)
