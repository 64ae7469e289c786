-- Delivered hire ids already stored in hired_employees, and whether an identical stored row exists.
WITH l AS (
  SELECT *, regexp_replace(line, '\r$', '') AS text FROM csv_deliveries
),
p AS (
  SELECT *, regexp_extract(object_name, '[^/]*$') AS base_name, text = '' AS blank,
         list_transform(
           regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda f: CASE WHEN regexp_matches(f, '^"(?:[^"]|"")*"$')
                     THEN replace(substring(f, 2, length(f) - 2), '""', '"') ELSE f END) AS raw
  FROM l
),
f AS (
  SELECT *, list_transform(raw, lambda v: CASE WHEN v IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan',
                                                         'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE v END) AS vals
  FROM p WHERE base_name = 'hired_employees.csv'
),
g AS (
  SELECT *, vals[1] AS f1, vals[2] AS f2, vals[3] AS f3, vals[4] AS f4, vals[5] AS f5, len(raw) AS n FROM f
),
k AS (
  SELECT *, NOT blank AND (n > 5 OR NOT (
      (f1 IS NULL OR (regexp_matches(f1, '^[+-]?[0-9]+(\.0*)?$') AND TRY_CAST(regexp_extract(f1, '^([+-]?[0-9]+)', 1) AS BIGINT) IS NOT NULL))
  AND (f4 IS NULL OR (regexp_matches(f4, '^[+-]?[0-9]+(\.0*)?$') AND TRY_CAST(regexp_extract(f4, '^([+-]?[0-9]+)', 1) AS BIGINT) IS NOT NULL))
  AND (f5 IS NULL OR (regexp_matches(f5, '^[+-]?[0-9]+(\.0*)?$') AND TRY_CAST(regexp_extract(f5, '^([+-]?[0-9]+)', 1) AS BIGINT) IS NOT NULL)))) AS bad
  FROM g
),
loaded AS (
  SELECT delivery_id FROM k GROUP BY delivery_id HAVING count(*) FILTER (WHERE bad) = 0
),
d AS (
  SELECT k.delivery_id, line_no,
         CAST(regexp_extract(f1, '^([+-]?[0-9]+)', 1) AS BIGINT) AS id, f2 AS name, f3 AS datetime,
         CAST(regexp_extract(f4, '^([+-]?[0-9]+)', 1) AS BIGINT) AS department_id,
         CAST(regexp_extract(f5, '^([+-]?[0-9]+)', 1) AS BIGINT) AS job_id
  FROM k JOIN loaded USING (delivery_id) WHERE NOT blank
),
s AS (SELECT id, count(*) AS stored_rows FROM hired_employees WHERE id IS NOT NULL GROUP BY id)
SELECT d.delivery_id, d.line_no, d.id, s.stored_rows,
       EXISTS (SELECT 1 FROM hired_employees h
               WHERE h.id = d.id AND h.name IS NOT DISTINCT FROM d.name
                 AND h.datetime IS NOT DISTINCT FROM d.datetime
                 AND h.department_id IS NOT DISTINCT FROM d.department_id
                 AND h.job_id IS NOT DISTINCT FROM d.job_id) AS same_row
FROM d JOIN s ON s.id = d.id
