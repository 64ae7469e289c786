-- Every backup-bucket object with the table and stamp its name encodes, if any.
WITH m AS (
  SELECT *, regexp_matches(name, '^backups/([a-z_]+)_([0-9]{8})_([0-9]{6})\.avro$') AS ok FROM snapshot_objects
)
SELECT name,
       CASE WHEN ok THEN regexp_extract(name, '^backups/([a-z_]+)_', 1) END AS table_name,
       CASE WHEN ok THEN try_strptime(regexp_extract(name, '_([0-9]{8}_[0-9]{6})\.avro$', 1), '%Y%m%d_%H%M%S') END AS stamp,
       coalesce(ok AND regexp_extract(name, '^backups/([a-z_]+)_', 1) IN ('departments', 'jobs', 'hired_employees'), false) AS registered,
       time_created
FROM m
