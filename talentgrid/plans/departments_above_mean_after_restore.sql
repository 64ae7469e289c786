-- The departments-above-mean report over hired_employees as restored from its newest snapshot.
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
h AS (
  SELECT s.*,
         CASE WHEN s.datetime IS NULL OR s.datetime = 'Null' THEN NULL
              ELSE CAST(regexp_replace(s.datetime, '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP)
         END AS t
  FROM hire_snapshots s JOIN chosen c ON s.snapshot_name = c.name
),
c AS (
  SELECT d.id, d.department, count(h.id) AS hired
  FROM h JOIN departments d ON h.department_id = d.id
  WHERE year(h.t) = 2021
  GROUP BY d.id, d.department
)
SELECT id, department, hired FROM c
WHERE hired > (SELECT avg(hired) FROM c)
ORDER BY hired DESC
