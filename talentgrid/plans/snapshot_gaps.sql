-- Intervals between consecutive registered-table snapshots (by name stamp) in which a weekly backup was missed.
WITH cat AS (
  SELECT name, regexp_extract(name, '^backups/([a-z_]+)_', 1) AS table_name,
         try_strptime(regexp_extract(name, '_([0-9]{8}_[0-9]{6})\.avro$', 1), '%Y%m%d_%H%M%S') AS stamp
  FROM snapshot_objects
  WHERE regexp_matches(name, '^backups/([a-z_]+)_([0-9]{8})_([0-9]{6})\.avro$')
),
reg AS (
  SELECT * FROM cat WHERE table_name IN ('departments', 'jobs', 'hired_employees') AND stamp IS NOT NULL
),
seq AS (
  SELECT table_name, name, stamp,
         lag(stamp) OVER (PARTITION BY table_name ORDER BY stamp, name) AS previous_stamp,
         lag(name) OVER (PARTITION BY table_name ORDER BY stamp, name) AS previous_name
  FROM reg
),
d AS (
  SELECT *, (epoch_us(stamp) - epoch_us(previous_stamp)) / 86400000000.0 AS days
  FROM seq WHERE previous_stamp IS NOT NULL
)
SELECT table_name, previous_name, name, CAST(days AS DOUBLE) AS days,
       CAST(round(days / 7) - 1 AS BIGINT) AS missed
FROM d WHERE round(days / 7) > 1
