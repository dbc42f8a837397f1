-- Round robin: the i-th onboarding request by id gets the (i mod n)-th MANAGER by user id.
WITH r AS (
    SELECT request_id, row_number() OVER (ORDER BY request_id) - 1 AS i
    FROM (SELECT DISTINCT request_id FROM api_requests
          WHERE route IN ('/user/insert/student/support', '/user/insert/teacher'))
),
m AS (SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS k, count(*) OVER () AS n FROM users WHERE role = 'MANAGER')
SELECT r.request_id, m.user_id AS manager_id FROM r LEFT JOIN m ON m.k = r.i % m.n
