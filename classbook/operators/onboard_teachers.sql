-- Teacher sign-ups: first failing rule, and the subject and working-hour counts of accepted ones.
WITH r AS (
    SELECT DISTINCT ON (request_id) request_id, CASE WHEN json_valid(body) THEN body END AS j
    FROM api_requests WHERE route = '/user/insert/teacher'
),
obj AS (SELECT request_id, j FROM r WHERE json_type(j) = 'OBJECT'),
days AS (
    SELECT request_id, 0 AS day, json_type(j, '$.monday') AS kind, json_type(j, '$.monday[*]') AS types,
           json_extract_string(j, '$.monday[*]') AS texts FROM obj
    UNION ALL SELECT request_id, 1 AS day, json_type(j, '$.tuesday') AS kind, json_type(j, '$.tuesday[*]') AS types,
           json_extract_string(j, '$.tuesday[*]') AS texts FROM obj
    UNION ALL SELECT request_id, 2 AS day, json_type(j, '$.wednesday') AS kind, json_type(j, '$.wednesday[*]') AS types,
           json_extract_string(j, '$.wednesday[*]') AS texts FROM obj
    UNION ALL SELECT request_id, 3 AS day, json_type(j, '$.thursday') AS kind, json_type(j, '$.thursday[*]') AS types,
           json_extract_string(j, '$.thursday[*]') AS texts FROM obj
    UNION ALL SELECT request_id, 4 AS day, json_type(j, '$.friday') AS kind, json_type(j, '$.friday[*]') AS types,
           json_extract_string(j, '$.friday[*]') AS texts FROM obj
    UNION ALL SELECT request_id, 5 AS day, json_type(j, '$.saturday') AS kind, json_type(j, '$.saturday[*]') AS types,
           json_extract_string(j, '$.saturday[*]') AS texts FROM obj
    UNION ALL SELECT request_id, 6 AS day, json_type(j, '$.sunday') AS kind, json_type(j, '$.sunday[*]') AS types,
           json_extract_string(j, '$.sunday[*]') AS texts FROM obj
),
elements AS (
    SELECT request_id, day, unnest(types) AS t, unnest(texts) AS s FROM days WHERE kind = 'ARRAY'
),
secs AS (
    SELECT request_id, day,
           CASE WHEN t = 'VARCHAR' AND regexp_full_match(s, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
                THEN CAST(substr(s, 1, 2) AS INTEGER) * 3600 + CAST(substr(s, 4, 2) AS INTEGER) * 60
                     + CAST(substr(s, 7, 2) AS INTEGER) END AS time_s
    FROM elements
),
day_ok AS (
    SELECT d.request_id, d.day,
           coalesce(d.kind = 'ARRAY', false)
           AND coalesce((SELECT bool_and(x.time_s IS NOT NULL) AND count(DISTINCT x.time_s) = count(*)
                         FROM secs x WHERE x.request_id = d.request_id AND x.day = d.day), true) AS ok
    FROM days d
),
hours_ok AS (SELECT request_id, bool_and(ok) AS all_valid FROM day_ok GROUP BY request_id),
f AS (
    SELECT r.request_id, r.j, coalesce(json_type(r.j) = 'OBJECT', false) AS obj,
           CASE WHEN json_type(r.j, '$.username') = 'VARCHAR' THEN json_extract_string(r.j, '$.username') END AS username,
           CASE WHEN json_type(r.j, '$.firstname') = 'VARCHAR' THEN json_extract_string(r.j, '$.firstname') END AS firstname,
           CASE WHEN json_type(r.j, '$.lastname') = 'VARCHAR' THEN json_extract_string(r.j, '$.lastname') END AS lastname,
           CASE WHEN json_type(r.j, '$.password') = 'VARCHAR' THEN json_extract_string(r.j, '$.password') END AS password,
           CASE WHEN json_type(r.j, '$.country') = 'VARCHAR' THEN json_extract_string(r.j, '$.country') END AS country,
           coalesce(json_type(r.j, '$.subject'), '') = 'ARRAY' AND json_array_length(r.j, '$.subject') > 0
             AND list_bool_and(list_transform(json_type(r.j, '$.subject[*]'), lambda x: x = 'VARCHAR'))
             AND NOT list_contains(json_extract_string(r.j, '$.subject[*]'), '') AS subjects_ok,
           coalesce(h.all_valid, false) AS hours_ok
    FROM r LEFT JOIN hours_ok h ON h.request_id = r.request_id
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
                WHEN NOT coalesce(subjects_ok, false) THEN 'bad_subjects'
                WHEN NOT hours_ok THEN 'bad_hours' END AS pre
    FROM f
),
d AS (
    SELECT p.*, coalesce(pre, CASE WHEN EXISTS (SELECT 1 FROM p p2 WHERE p2.pre IS NULL AND p2.name_key = p.name_key
                                                AND p2.request_id < p.request_id) THEN 'name_taken' END) AS reason
    FROM p
)
SELECT d.request_id, d.name_key AS username, d.reason IS NULL AS accepted, d.reason,
       CASE WHEN d.reason IS NULL THEN CAST(len(list_distinct(list_transform(json_extract_string(d.j, '$.subject[*]'),
            lambda x: upper(x)))) AS INTEGER) END AS subject_count,
       CASE WHEN d.reason IS NULL THEN CAST((SELECT count(*) FROM secs s WHERE s.request_id = d.request_id) AS INTEGER) END
           AS hour_count
FROM d
