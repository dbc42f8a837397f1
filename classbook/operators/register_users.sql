-- Parent, manager and admin sign-ups: first failing rule, and new user ids in request order for accepted ones.
WITH r AS (
    SELECT DISTINCT ON (request_id) request_id, route, CASE WHEN json_valid(body) THEN body END AS j
    FROM api_requests WHERE route IN ('/user/insert/parent', '/user/insert/manager', '/user/insert/admin')
),
f AS (
    SELECT request_id, route, coalesce(json_type(j) = 'OBJECT', false) AS obj,
           CASE WHEN json_type(j, '$.username') = 'VARCHAR' THEN json_extract_string(j, '$.username') END AS username,
           CASE WHEN json_type(j, '$.firstname') = 'VARCHAR' THEN json_extract_string(j, '$.firstname') END AS firstname,
           CASE WHEN json_type(j, '$.lastname') = 'VARCHAR' THEN json_extract_string(j, '$.lastname') END AS lastname,
           CASE WHEN json_type(j, '$.password') = 'VARCHAR' THEN json_extract_string(j, '$.password') END AS password,
           CASE WHEN json_type(j, '$.country') = 'VARCHAR' THEN json_extract_string(j, '$.country') END AS country
    FROM r
),
p AS (
    SELECT request_id, route, lower(username) AS username,
           CASE WHEN NOT obj THEN 'malformed'
                WHEN EXISTS (SELECT 1 FROM users u WHERE lower(u.username) = lower(f.username)) THEN 'name_taken'
                WHEN coalesce(username, '') = '' OR coalesce(firstname, '') = '' OR coalesce(lastname, '') = ''
                     OR coalesce(password, '') = '' OR coalesce(country, '') = '' THEN 'empty_field'
                WHEN length(password) < 8 OR length(password) > 20 THEN 'password_length'
                WHEN NOT regexp_matches(password, '[A-Z]') THEN 'no_upper'
                WHEN NOT regexp_matches(password, '[a-z]') THEN 'no_lower'
                WHEN NOT regexp_matches(password, '[0-9]') THEN 'no_digit'
                WHEN NOT regexp_matches(password, '[!@#$%^&*(),.?":{}|<>]') THEN 'no_special' END AS pre
    FROM f
),
d AS (
    SELECT p.*, coalesce(pre, CASE WHEN EXISTS (SELECT 1 FROM p p2 WHERE p2.pre IS NULL AND p2.username = p.username
                                               AND p2.request_id < p.request_id) THEN 'name_taken' END) AS reason
    FROM p
)
SELECT request_id, upper(regexp_extract(route, '[^/]*$')) AS role, username, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN (SELECT max(user_id) FROM users)
            + row_number() OVER (PARTITION BY reason IS NULL ORDER BY request_id) END AS user_id
FROM d
