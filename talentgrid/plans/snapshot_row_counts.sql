-- Row and employee counts of every hired_employees backup.
WITH cat AS (
  SELECT name,
         CASE WHEN regexp_matches(name, '^backups/([a-z_]+)_([0-9]{8})_([0-9]{6})\.avro$')
              THEN regexp_extract(name, '^backups/([a-z_]+)_([0-9]{8})_([0-9]{6})\.avro$', 1) END AS table_name,
         time_created
  FROM snapshot_objects
),
c AS (
  SELECT snapshot_name, count(*) AS rows, count(DISTINCT id) FILTER (WHERE id <> -1) AS distinct_ids
  FROM hire_snapshots GROUP BY snapshot_name
)
SELECT cat.name AS snapshot_name, cat.time_created,
       coalesce(c.rows, 0) AS rows, coalesce(c.distinct_ids, 0) AS distinct_ids
FROM cat LEFT JOIN c ON c.snapshot_name = cat.name
WHERE cat.table_name = 'hired_employees'
