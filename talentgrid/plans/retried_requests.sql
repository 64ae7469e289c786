-- Requests whose body repeats an earlier request's body exactly, with the earliest such request.
WITH ranked AS (
  SELECT request_id, body,
         first_value(request_id) OVER (PARTITION BY body ORDER BY received_at, request_id) AS first_request_id
  FROM insert_requests WHERE body IS NOT NULL
)
SELECT request_id, first_request_id FROM ranked WHERE request_id <> first_request_id
