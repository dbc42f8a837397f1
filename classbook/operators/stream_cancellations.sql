-- New cancelled pairs from the cancel log, stamped with the time of their lowest request id.
WITH r AS (
    SELECT DISTINCT ON (request_id) request_id, actor_id AS user_id, requested_at,
           CASE WHEN json_valid(body) THEN body END AS j
    FROM api_requests WHERE route = '/portal/cancel'
),
p AS (
    SELECT request_id, user_id, requested_at,
           CASE WHEN json_type(j, '$.sessionID') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.sessionID') AS BIGINT)
                WHEN json_type(j, '$.sessionID') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.sessionID'), '[0-9]+')
                THEN TRY_CAST(json_extract_string(j, '$.sessionID') AS BIGINT) END AS session_id
    FROM r
)
SELECT session_id, user_id, arg_min(requested_at, request_id) AS cancelled_at
FROM p
WHERE session_id > 0
  AND EXISTS (SELECT 1 FROM class_sessions s WHERE s.session_id = p.session_id)
  AND EXISTS (SELECT 1 FROM users u WHERE u.user_id = p.user_id)
  AND NOT EXISTS (SELECT 1 FROM cancellations c WHERE c.session_id = p.session_id AND c.user_id = p.user_id)
GROUP BY session_id, user_id
