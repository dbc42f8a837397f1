-- Group-class student sign-ups: first failing rule, the room, and the fee's paid-until date.
WITH r AS (
    SELECT DISTINCT ON (request_id) request_id, requested_at, CASE WHEN json_valid(body) THEN body END AS j
    FROM api_requests WHERE route = '/user/insert/student/general'
),
f AS (
    SELECT request_id, requested_at, coalesce(json_type(j) = 'OBJECT', false) AS obj,
           CASE WHEN json_type(j, '$.username') = 'VARCHAR' THEN json_extract_string(j, '$.username') END AS username,
           CASE WHEN json_type(j, '$.firstname') = 'VARCHAR' THEN json_extract_string(j, '$.firstname') END AS firstname,
           CASE WHEN json_type(j, '$.lastname') = 'VARCHAR' THEN json_extract_string(j, '$.lastname') END AS lastname,
           CASE WHEN json_type(j, '$.password') = 'VARCHAR' THEN json_extract_string(j, '$.password') END AS password,
           CASE WHEN json_type(j, '$.country') = 'VARCHAR' THEN json_extract_string(j, '$.country') END AS country,
           CASE WHEN json_type(j, '$.parentID') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.parentID') AS BIGINT)
                WHEN json_type(j, '$.parentID') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.parentID'), '[0-9]+')
                THEN TRY_CAST(json_extract_string(j, '$.parentID') AS BIGINT) END AS parent_id,
           CASE WHEN json_type(j, '$.classroom') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.classroom') AS BIGINT)
                WHEN json_type(j, '$.classroom') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.classroom'), '[0-9]+')
                THEN TRY_CAST(json_extract_string(j, '$.classroom') AS BIGINT) END AS classroom_id
    FROM r
),
p AS (
    SELECT f.*, lower(username) AS name_key,
           CASE WHEN NOT obj THEN 'malformed'
                WHEN EXISTS (SELECT 1 FROM users u WHERE lower(u.username) = lower(f.username)) THEN 'name_taken'
                WHEN coalesce(username, '') = '' OR coalesce(firstname, '') = '' OR coalesce(lastname, '') = ''
                     OR coalesce(password, '') = '' OR coalesce(country, '') = '' THEN 'empty_field'
                WHEN length(password) < 8 OR length(password) > 20 THEN 'password_length'
                WHEN NOT regexp_matches(password, '[A-Z]') THEN 'no_upper'
                WHEN NOT regexp_matches(password, '[a-z]') THEN 'no_lower'
                WHEN NOT regexp_matches(password, '[0-9]') THEN 'no_digit'
                WHEN NOT regexp_matches(password, '[!@#$%^&*(),.?":{}|<>]') THEN 'no_special'
                WHEN NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = f.parent_id AND u.role = 'PARENT') THEN 'bad_parent'
           END AS pre
    FROM f
),
q AS (
    SELECT p.*, coalesce(pre,
               CASE WHEN EXISTS (SELECT 1 FROM p p2 WHERE p2.pre IS NULL AND p2.name_key = p.name_key
                                 AND p2.request_id < p.request_id) THEN 'name_taken' END,
               CASE WHEN NOT EXISTS (SELECT 1 FROM classrooms c WHERE c.classroom_id = p.classroom_id
                                     AND c.class_type = 'GENERAL') THEN 'bad_classroom' END) AS pre2
    FROM p
),
s AS (
    SELECT q.*, row_number() OVER (PARTITION BY classroom_id, pre2 IS NULL ORDER BY request_id) AS k,
           (SELECT count(*) FROM enrollments e WHERE e.classroom_id = q.classroom_id) AS seated,
           (SELECT max(max_students) FROM classrooms c WHERE c.classroom_id = q.classroom_id) AS cap
    FROM q
),
d AS (SELECT s.*, coalesce(pre2, CASE WHEN seated + k - 1 >= cap THEN 'room_full' END) AS reason FROM s)
SELECT request_id, name_key AS username, classroom_id, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN CAST(CAST(requested_at AS DATE) + INTERVAL 2 DAY AS DATE) END AS paid_till
FROM d
