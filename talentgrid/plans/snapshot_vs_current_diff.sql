-- Whole-row differences between the newest hired_employees snapshot and the sentinel-filled table.
WITH cat AS (
  SELECT name,
         CASE WHEN regexp_matches(name, '^backups/([a-z_]+)_([0-9]{8})_([0-9]{6})\.avro$')
              THEN regexp_extract(name, '^backups/([a-z_]+)_([0-9]{8})_([0-9]{6})\.avro$', 1) END AS table_name,
         time_created
  FROM snapshot_objects
),
chosen AS (
  SELECT name FROM (
    SELECT name, row_number() OVER (ORDER BY time_created DESC, name DESC) AS r
    FROM cat WHERE table_name = 'hired_employees'
  ) WHERE r = 1
),
snap AS (
  SELECT s.id, s.name, s.datetime, s.department_id, s.job_id, count(*) AS n
  FROM hire_snapshots s JOIN chosen c ON s.snapshot_name = c.name
  GROUP BY ALL
),
cur AS (
  SELECT coalesce(id, -1) AS id, coalesce(name, 'Null') AS name, coalesce(datetime, 'Null') AS datetime,
         coalesce(department_id, -1) AS department_id, coalesce(job_id, -1) AS job_id, count(*) AS n
  FROM hired_employees GROUP BY ALL
)
SELECT coalesce(snap.id, cur.id) AS id, coalesce(snap.name, cur.name) AS name,
       coalesce(snap.datetime, cur.datetime) AS datetime,
       coalesce(snap.department_id, cur.department_id) AS department_id,
       coalesce(snap.job_id, cur.job_id) AS job_id,
       coalesce(snap.n, 0) AS in_snapshot, coalesce(cur.n, 0) AS in_current
FROM snap FULL OUTER JOIN cur
  ON snap.id = cur.id AND snap.name = cur.name AND snap.datetime = cur.datetime
 AND snap.department_id = cur.department_id AND snap.job_id = cur.job_id
WHERE coalesce(snap.n, 0) <> coalesce(cur.n, 0)
