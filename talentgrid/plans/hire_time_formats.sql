-- Hire-time text shapes (digits shown as 9) with row counts, unreadable rows and the smallest example.
SELECT regexp_replace(datetime, '[0-9]', '9', 'g') AS shape,
       count(*) AS rows,
       count(*) FILTER (datetime <> 'Null' AND NOT (regexp_matches(datetime, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$')
           AND TRY_CAST(regexp_replace(datetime, '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) IS NOT NULL)) AS unreadable,
       min(datetime) AS example
FROM hired_employees
GROUP BY 1
