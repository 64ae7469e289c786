-- The newest snapshot object of each registered table in the backup listing.
WITH cat AS (
  SELECT name,
         CASE WHEN regexp_matches(name, '^backups/([a-z_]+)_([0-9]{8})_([0-9]{6})\.avro$')
              THEN regexp_extract(name, '^backups/([a-z_]+)_([0-9]{8})_([0-9]{6})\.avro$', 1) END AS table_name,
         time_created
  FROM snapshot_objects
),
ranked AS (
  SELECT table_name, name, time_created,
         row_number() OVER (PARTITION BY table_name ORDER BY time_created DESC, name DESC) AS r
  FROM cat WHERE table_name IN ('departments', 'jobs', 'hired_employees')
)
SELECT table_name, name AS snapshot_name, time_created FROM ranked WHERE r = 1
