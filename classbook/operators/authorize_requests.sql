-- Each request allowed or denied under the routes' role policy.
WITH r AS (SELECT DISTINCT ON (request_id) request_id, route, actor_id FROM api_requests)
SELECT r.request_id, r.route, u.role AS actor_role,
       CASE WHEN r.route = '/user/insert/parent' THEN true
            WHEN r.route IN ('/user/insert/student/support', '/user/insert/student/general')
                THEN coalesce(u.role IN ('ADMIN', 'MANAGER', 'PARENT'), false)
            WHEN r.route = '/user/insert/classroom' THEN coalesce(u.role IN ('ADMIN', 'MANAGER'), false)
            WHEN r.route IN ('/user/insert/teacher', '/user/insert/manager', '/user/insert/admin', '/portal/topup')
                THEN coalesce(u.role = 'ADMIN', false)
            WHEN starts_with(r.route, '/portal/') THEN u.role IS NOT NULL
            ELSE false END AS allowed
FROM r LEFT JOIN users u ON u.user_id = r.actor_id
