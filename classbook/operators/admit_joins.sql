-- Join requests: first failing rule, and for admitted ones the pair's stored or earliest admitted time.
WITH r AS (
    SELECT DISTINCT ON (request_id) request_id, actor_id AS user_id, requested_at,
           CASE WHEN json_valid(body) THEN body END AS j
    FROM api_requests WHERE route = '/portal/join'
),
p AS (
    SELECT request_id, user_id, requested_at,
           CASE WHEN json_type(j, '$.sessionID') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.sessionID') AS BIGINT)
                WHEN json_type(j, '$.sessionID') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.sessionID'), '[0-9]+')
                THEN TRY_CAST(json_extract_string(j, '$.sessionID') AS BIGINT) END AS sid
    FROM r
),
d AS (
    SELECT p.request_id, p.user_id, p.requested_at, CASE WHEN p.sid > 0 THEN p.sid END AS session_id,
           CASE WHEN p.sid IS NULL OR p.sid <= 0 THEN 'malformed'
                WHEN s.session_id IS NULL THEN 'unknown_session'
                WHEN date_trunc('minute', p.requested_at) < s.class_date + to_seconds(s.time_s) - INTERVAL 10 MINUTE
                  OR date_trunc('minute', p.requested_at) > s.class_date + to_seconds(s.time_s) + INTERVAL 50 MINUTE
                THEN 'outside_window'
                WHEN NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = p.user_id) THEN 'unknown_user' END AS reason
    FROM p LEFT JOIN class_sessions s ON s.session_id = CASE WHEN p.sid > 0 THEN p.sid END
),
stored AS (SELECT session_id, user_id, min(joined_at) AS joined_at FROM class_joins GROUP BY session_id, user_id)
SELECT d.request_id, d.session_id, d.user_id, d.reason IS NULL AS accepted, d.reason,
       CASE WHEN d.reason IS NULL THEN coalesce(st.joined_at, min(d.requested_at) FILTER (WHERE d.reason IS NULL)
                                                 OVER (PARTITION BY d.session_id, d.user_id)) END AS joined_at
FROM d LEFT JOIN stored st ON st.session_id = d.session_id AND st.user_id = d.user_id
