-- Usernames proposed in sign-ups, and whether no user holds them ignoring case.
WITH r AS (
    SELECT DISTINCT ON (request_id) request_id, CASE WHEN json_valid(body) THEN body END AS j
    FROM api_requests WHERE starts_with(route, '/user/insert/')
),
proposed AS (
    SELECT DISTINCT json_extract_string(j, '$.username') AS username FROM r
    WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.username') = 'VARCHAR' AND json_extract_string(j, '$.username') <> ''
)
SELECT p.username, NOT EXISTS (SELECT 1 FROM users u WHERE lower(u.username) = lower(p.username)) AS available
FROM proposed p
