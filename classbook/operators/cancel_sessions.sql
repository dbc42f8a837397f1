-- Cancel requests in request order: first failing rule; a second cancel of a pair is a repeat.
WITH r AS (
    SELECT DISTINCT ON (request_id) request_id, actor_id AS user_id, CASE WHEN json_valid(body) THEN body END AS j
    FROM api_requests WHERE route = '/portal/cancel'
),
p AS (
    SELECT request_id, user_id,
           CASE WHEN json_type(j, '$.sessionID') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.sessionID') AS BIGINT)
                WHEN json_type(j, '$.sessionID') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.sessionID'), '[0-9]+')
                THEN TRY_CAST(json_extract_string(j, '$.sessionID') AS BIGINT) END AS sid
    FROM r
),
q AS (
    SELECT request_id, user_id, CASE WHEN sid > 0 THEN sid END AS session_id,
           CASE WHEN sid IS NULL OR sid <= 0 THEN 'malformed'
                WHEN NOT EXISTS (SELECT 1 FROM class_sessions s WHERE s.session_id = p.sid) THEN 'unknown_session'
                WHEN NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = p.user_id) THEN 'unknown_user' END AS pre
    FROM p
),
d AS (
    SELECT q.*, coalesce(pre, CASE WHEN EXISTS (SELECT 1 FROM cancellations c WHERE c.session_id = q.session_id
                                                AND c.user_id = q.user_id)
                                     OR EXISTS (SELECT 1 FROM q q2 WHERE q2.pre IS NULL AND q2.session_id = q.session_id
                                                AND q2.user_id = q.user_id AND q2.request_id < q.request_id)
                                   THEN 'repeat' END) AS reason
    FROM q
)
SELECT request_id, session_id, user_id, reason IS NULL AS accepted, reason FROM d
