-- Newest snapshot of each registered table, with the rows its manifest claims and the rows it holds.
WITH named AS (
  SELECT regexp_extract(name, '^backups/([a-z_]+)_[0-9]{8}_[0-9]{6}\.avro$', 1) AS table_name, name, time_created
  FROM snapshot_objects
),
newest AS (
  SELECT table_name, name FROM named
  QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY time_created DESC, name DESC) = 1
),
held AS (
  SELECT snapshot_name, count(*) AS n
  FROM (SELECT snapshot_name FROM department_snapshots UNION ALL SELECT snapshot_name FROM job_snapshots
        UNION ALL SELECT snapshot_name FROM hire_snapshots)
  GROUP BY 1
),
claimed AS (SELECT snapshot_name, sum("rows") AS n FROM snapshot_manifest GROUP BY 1)
SELECT t.table_name, w.name AS snapshot_name,
       CASE WHEN w.name IS NOT NULL THEN CAST(coalesce(c.n, 0) AS BIGINT) END AS manifest_rows,
       CASE WHEN w.name IS NOT NULL THEN CAST(coalesce(h.n, 0) AS BIGINT) END AS restored_rows,
       w.name IS NOT NULL AND coalesce(c.n, 0) = coalesce(h.n, 0) AS matches
FROM (VALUES ('departments'), ('jobs'), ('hired_employees')) t(table_name)
LEFT JOIN newest w USING (table_name)
LEFT JOIN claimed c ON c.snapshot_name = w.name
LEFT JOIN held h ON h.snapshot_name = w.name
