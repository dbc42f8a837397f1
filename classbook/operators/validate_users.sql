-- Sign-up requests with the first failing field or password rule.
WITH r AS (
    SELECT DISTINCT ON (request_id) request_id, route, CASE WHEN json_valid(body) THEN body END AS j
    FROM api_requests WHERE starts_with(route, '/user/insert/') AND route <> '/user/insert/classroom'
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
d AS (
    SELECT request_id, route,
           CASE WHEN NOT obj THEN 'malformed'
                WHEN coalesce(username, '') = '' OR coalesce(firstname, '') = '' OR coalesce(lastname, '') = ''
                     OR coalesce(password, '') = '' OR coalesce(country, '') = '' THEN 'empty_field'
                WHEN length(password) < 8 OR length(password) > 20 THEN 'password_length'
                WHEN NOT regexp_matches(password, '[A-Z]') THEN 'no_upper'
                WHEN NOT regexp_matches(password, '[a-z]') THEN 'no_lower'
                WHEN NOT regexp_matches(password, '[0-9]') THEN 'no_digit'
                WHEN NOT regexp_matches(password, '[!@#$%^&*(),.?":{}|<>]') THEN 'no_special' END AS reason
    FROM f
)
SELECT request_id, route, reason IS NULL AS valid, reason FROM d
