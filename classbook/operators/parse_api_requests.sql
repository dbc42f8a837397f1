-- One typed record per request id: whether the body is a JSON object, and its top-level key count.
WITH r AS (
    SELECT DISTINCT ON (request_id) request_id, route, actor_id, requested_at,
           CASE WHEN json_valid(body) THEN body END AS j
    FROM api_requests
)
SELECT request_id, route, actor_id, requested_at, coalesce(json_type(j) = 'OBJECT', false) AS is_object,
       CASE WHEN json_type(j) = 'OBJECT' THEN CAST(len(json_keys(j)) AS INTEGER) END AS field_count
FROM r
