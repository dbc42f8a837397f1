-- Requested sessions for missed days: first failing rule, else created from the slot (first request wins).
WITH r AS (
    SELECT DISTINCT ON (request_id) request_id, CASE WHEN json_valid(body) THEN body END AS j
    FROM api_requests WHERE route = '/portal/insert/class/history'
),
p AS (
    SELECT request_id, json_type(j) = 'OBJECT' AS is_object,
           CASE WHEN json_type(j, '$.classID') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.classID') AS BIGINT)
                WHEN json_type(j, '$.classID') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.classID'), '[0-9]+')
                THEN TRY_CAST(json_extract_string(j, '$.classID') AS BIGINT) END AS slot_id,
           CASE WHEN json_type(j, '$.classDate') = 'VARCHAR'
                 AND regexp_full_match(json_extract_string(j, '$.classDate'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(json_extract_string(j, '$.classDate') AS DATE) END AS class_date,
           CASE WHEN json_type(j, '$.classTime') = 'VARCHAR'
                 AND regexp_full_match(json_extract_string(j, '$.classTime'), '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
                THEN CAST(substr(json_extract_string(j, '$.classTime'), 1, 2) AS INTEGER) * 3600
                   + CAST(substr(json_extract_string(j, '$.classTime'), 4, 2) AS INTEGER) * 60
                   + CAST(substr(json_extract_string(j, '$.classTime'), 7, 2) AS INTEGER) END AS time_s
    FROM r
),
c AS (
    SELECT p.*, t.classroom_id, t.teacher_id, t.slot_id IS NOT NULL AS known,
           CASE WHEN NOT coalesce(p.is_object, false) OR p.slot_id IS NULL THEN 'malformed'
                WHEN t.slot_id IS NULL THEN 'unknown_slot'
                WHEN p.class_date IS NULL THEN 'bad_date'
                WHEN p.time_s IS NULL THEN 'bad_time' END AS pre
    FROM p LEFT JOIN timetable t ON t.slot_id = p.slot_id
),
d AS (
    SELECT c.*,
           CASE WHEN pre IS NOT NULL THEN pre
                WHEN EXISTS (SELECT 1 FROM class_sessions s WHERE s.classroom_id = c.classroom_id
                             AND s.class_date = c.class_date AND s.time_s = c.time_s) THEN 'exists'
                WHEN EXISTS (SELECT 1 FROM c c2 WHERE c2.pre IS NULL AND c2.classroom_id = c.classroom_id
                             AND c2.class_date = c.class_date AND c2.time_s = c.time_s AND c2.request_id < c.request_id)
                THEN 'exists' END AS reason
    FROM c
)
SELECT d.request_id, d.reason IS NULL AS accepted, d.reason,
       CASE WHEN d.reason IS NULL THEN d.classroom_id END AS classroom_id,
       CASE WHEN d.reason IS NULL THEN d.teacher_id END AS teacher_id,
       CASE WHEN d.reason IS NULL THEN nullif(cr.parent_id, 0) END AS parent_id,
       CASE WHEN d.reason IS NULL THEN d.class_date END AS class_date,
       CASE WHEN d.reason IS NULL THEN d.time_s END AS time_s
FROM d LEFT JOIN classrooms cr ON cr.classroom_id = d.classroom_id
