-- Per user, distinct sessions with a visible join dated after the user's cutoff.
WITH pay AS (
    SELECT holder_id AS user_id, max(last_paid) AS last_paid FROM billing_accounts WHERE kind = 'TEACHER_RATE' GROUP BY holder_id
),
cut AS (
    SELECT u.user_id, u.role,
           CASE WHEN u.role = 'TEACHER' THEN p.last_paid ELSE CAST({{as_of}} - INTERVAL 1 MONTH AS DATE) END AS cutoff
    FROM users u LEFT JOIN pay p ON p.user_id = u.user_id
),
seen AS (
    SELECT c.user_id, j.session_id FROM cut c JOIN class_joins j ON c.role = 'ADMIN' AND j.class_date > c.cutoff
    UNION ALL
    SELECT c.user_id, j.session_id FROM cut c JOIN class_joins j ON c.role IN ('STUDENT', 'TEACHER') AND j.user_id = c.user_id
    WHERE j.class_date > c.cutoff
    UNION ALL
    SELECT c.user_id, j.session_id FROM cut c JOIN parent_links pl ON c.role = 'PARENT' AND pl.parent_id = c.user_id
    JOIN class_joins j ON j.user_id = pl.student_id WHERE j.class_date > c.cutoff
    UNION ALL
    SELECT c.user_id, j.session_id FROM cut c JOIN classrooms r ON c.role = 'MANAGER' AND r.manager_id = c.user_id
    JOIN class_joins j ON j.classroom_id = r.classroom_id WHERE j.class_date > c.cutoff
),
counts AS (SELECT user_id, count(DISTINCT session_id) AS n FROM seen GROUP BY user_id)
SELECT u.user_id, coalesce(c.n, 0) AS count FROM users u LEFT JOIN counts c ON c.user_id = u.user_id
