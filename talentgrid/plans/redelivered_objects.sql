-- Object names delivered more than once, and whether every delivery had the same lines.
WITH per_object AS (
  SELECT object_name, count(DISTINCT delivery_id) AS deliveries,
         min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at
  FROM csv_deliveries GROUP BY object_name HAVING count(DISTINCT delivery_id) >= 2
),
content AS (
  SELECT delivery_id, any_value(object_name) AS object_name,
         list_sort(list(line_no::VARCHAR || chr(31) || line)) AS lines
  FROM csv_deliveries GROUP BY delivery_id
)
SELECT p.object_name, p.deliveries, p.first_arrived_at, p.last_arrived_at,
       count(DISTINCT c.lines) = 1 AS same_content
FROM per_object p JOIN content c ON c.object_name = p.object_name
GROUP BY ALL
