-- Teacher sign-ups' weekday time arrays as one row per request, Monday-0 day and valid start time.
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
hours_ok AS (SELECT request_id, bool_and(ok) AS all_valid FROM day_ok GROUP BY request_id)
SELECT DISTINCT s.request_id, s.day, s.time_s, h.all_valid
FROM secs s JOIN hours_ok h ON h.request_id = s.request_id
WHERE s.time_s IS NOT NULL
