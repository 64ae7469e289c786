-- Delivered CSV lines and distinct deliveries per UTC hour of arrival and object base name.
SELECT to_timestamp(floor(epoch(arrived_at) / 3600) * 3600) AS window_start,
       regexp_extract(object_name, '[^/]*$') AS base_name,
       count(*) AS lines, count(DISTINCT delivery_id) AS deliveries
FROM csv_deliveries
GROUP BY ALL
