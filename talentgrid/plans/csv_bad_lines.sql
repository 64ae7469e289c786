-- Lines that by themselves reject their routed CSV delivery, with the reason.
WITH l AS (
  SELECT *,
         regexp_replace(line, '\r$', '') AS text,
         regexp_extract(object_name, '[^/]*$') AS base_name
  FROM csv_deliveries
),
p AS (
  SELECT *,
         CASE base_name WHEN 'departments.csv' THEN 'departments' WHEN 'jobs.csv' THEN 'jobs'
                        WHEN 'hired_employees.csv' THEN 'hired_employees' END AS table_name,
         text = '' AS blank,
         list_transform(
           regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda f: CASE WHEN regexp_matches(f, '^"(?:[^"]|"")*"$')
                     THEN replace(substring(f, 2, length(f) - 2), '""', '"') ELSE f END
         ) AS raw
  FROM l
),
f AS (
  SELECT *,
         len(raw) AS n,
         list_transform(raw, lambda v: CASE WHEN v IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan',
                                                  'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE v END) AS vals
  FROM p
),
g AS (
  SELECT *, vals[1] AS f1, vals[2] AS f2, vals[3] AS f3, vals[4] AS f4, vals[5] AS f5,
         CASE table_name WHEN 'hired_employees' THEN 5 ELSE 2 END AS width
  FROM f
),
k AS (
  SELECT *,
         table_name IS NOT NULL AND NOT blank AND n > width AS extra_field,
         table_name IS NOT NULL AND NOT blank AND n <= width AND NOT (
           (f1 IS NULL OR (regexp_matches(f1, '^[+-]?[0-9]+(\.0*)?$')
                           AND TRY_CAST(regexp_extract(f1, '^([+-]?[0-9]+)', 1) AS BIGINT) IS NOT NULL))
           AND (table_name <> 'hired_employees' OR (
             (f4 IS NULL OR (regexp_matches(f4, '^[+-]?[0-9]+(\.0*)?$')
                             AND TRY_CAST(regexp_extract(f4, '^([+-]?[0-9]+)', 1) AS BIGINT) IS NOT NULL))
             AND (f5 IS NULL OR (regexp_matches(f5, '^[+-]?[0-9]+(\.0*)?$')
                                 AND TRY_CAST(regexp_extract(f5, '^([+-]?[0-9]+)', 1) AS BIGINT) IS NOT NULL))))
         ) AS bad_integer
  FROM g
),
v AS (
  SELECT delivery_id, any_value(object_name) AS object_name, any_value(table_name) AS table_name,
         count(*) FILTER (WHERE NOT blank) AS nonblank,
         count(*) FILTER (WHERE extra_field OR bad_integer) AS bad
  FROM k GROUP BY delivery_id
),
verdicts AS (
  SELECT delivery_id, object_name, table_name,
         CASE WHEN table_name IS NULL THEN 'ignored' WHEN bad > 0 THEN 'rejected' ELSE 'loaded' END AS status,
         CASE WHEN table_name IS NOT NULL AND bad = 0 THEN nonblank ELSE 0 END AS rows_loaded
  FROM v
),
loaded AS (
  SELECT k.* FROM k JOIN verdicts USING (delivery_id)
  WHERE verdicts.status = 'loaded' AND NOT k.blank
),
typed AS (
  SELECT *,
         CAST(regexp_extract(f1, '^([+-]?[0-9]+)', 1) AS BIGINT) AS i1,
         CAST(regexp_extract(f4, '^([+-]?[0-9]+)', 1) AS BIGINT) AS i4,
         CAST(regexp_extract(f5, '^([+-]?[0-9]+)', 1) AS BIGINT) AS i5
  FROM loaded
)
SELECT delivery_id, line_no, object_name,
       CASE WHEN extra_field THEN 'extra_field' ELSE 'bad_integer' END AS reason, line
FROM k WHERE extra_field OR bad_integer
