-- The rows hired_employees holds after a restore from its newest snapshot.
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
)
SELECT s.id, s.name, s.datetime, s.department_id, s.job_id
FROM hire_snapshots s JOIN chosen c ON s.snapshot_name = c.name
