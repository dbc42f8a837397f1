-- Admitted (session, user) pairs of the join log: earliest admitted request time, or the stored join time.
WITH r AS (
    SELECT DISTINCT ON (request_id) request_id, actor_id AS user_id, requested_at,
           CASE WHEN json_valid(body) THEN body END AS j
    FROM api_requests WHERE route = '/portal/join'
),
p AS (
    SELECT user_id, requested_at,
           CASE WHEN json_type(j, '$.sessionID') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.sessionID') AS BIGINT)
                WHEN json_type(j, '$.sessionID') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.sessionID'), '[0-9]+')
                THEN TRY_CAST(json_extract_string(j, '$.sessionID') AS BIGINT) END AS session_id
    FROM r
),
admitted AS (
    SELECT p.session_id, p.user_id, min(p.requested_at) AS first_request
    FROM p JOIN class_sessions s ON s.session_id = p.session_id AND p.session_id > 0
    WHERE EXISTS (SELECT 1 FROM users u WHERE u.user_id = p.user_id)
      AND date_trunc('minute', p.requested_at) BETWEEN s.class_date + to_seconds(s.time_s) - INTERVAL 10 MINUTE
                                                   AND s.class_date + to_seconds(s.time_s) + INTERVAL 50 MINUTE
    GROUP BY p.session_id, p.user_id
),
stored AS (SELECT session_id, user_id, min(joined_at) AS joined_at FROM class_joins GROUP BY session_id, user_id)
SELECT a.session_id, a.user_id, coalesce(st.joined_at, a.first_request) AS joined_at
FROM admitted a LEFT JOIN stored st ON st.session_id = a.session_id AND st.user_id = a.user_id
