-- Home-page statistics per user: scheduled and taken counts since the cutoff, score 0, teacher's rate.
WITH pay AS (
    SELECT holder_id AS user_id, max(last_paid) AS last_paid FROM billing_accounts WHERE kind = 'TEACHER_RATE' GROUP BY holder_id
),
rate AS (
    SELECT holder_id AS user_id, rate,
           row_number() OVER (PARTITION BY holder_id ORDER BY last_paid DESC NULLS LAST, rate DESC NULLS LAST) AS rn
    FROM billing_accounts WHERE kind = 'TEACHER_RATE'
),
cut AS (
    SELECT u.user_id, u.role,
           CASE WHEN u.role = 'TEACHER' THEN p.last_paid ELSE CAST({{as_of}} - INTERVAL 1 MONTH AS DATE) END AS cutoff
    FROM users u LEFT JOIN pay p ON p.user_id = u.user_id
),
scheduled AS (
    SELECT c.user_id, s.session_id FROM cut c JOIN class_sessions s ON c.role = 'ADMIN' AND s.class_date > c.cutoff
    UNION ALL
    SELECT c.user_id, s.session_id FROM cut c JOIN class_sessions s ON c.role = 'TEACHER' AND s.teacher_id = c.user_id
    WHERE s.class_date > c.cutoff
    UNION ALL
    SELECT c.user_id, s.session_id FROM cut c JOIN enrollments e ON c.role = 'STUDENT' AND e.student_id = c.user_id
    JOIN class_sessions s ON s.classroom_id = e.classroom_id WHERE s.class_date > c.cutoff
    UNION ALL
    SELECT c.user_id, s.session_id FROM cut c JOIN parent_links pl ON c.role = 'PARENT' AND pl.parent_id = c.user_id
    JOIN enrollments e ON e.student_id = pl.student_id
    JOIN class_sessions s ON s.classroom_id = e.classroom_id WHERE s.class_date > c.cutoff
    UNION ALL
    SELECT c.user_id, s.session_id FROM cut c JOIN classrooms r ON c.role = 'MANAGER' AND r.manager_id = c.user_id
    JOIN class_sessions s ON s.classroom_id = r.classroom_id WHERE s.class_date > c.cutoff
),
taken AS (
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
sc AS (SELECT user_id, count(DISTINCT session_id) AS n FROM scheduled GROUP BY user_id),
tk AS (SELECT user_id, count(DISTINCT session_id) AS n FROM taken GROUP BY user_id)
SELECT u.user_id, coalesce(sc.n, 0) AS total_classes, coalesce(tk.n, 0) AS total_taken, 0.0 AS average_score,
       CASE WHEN u.role = 'TEACHER' THEN r.rate ELSE 0 END AS payment_value, {{as_of}} AS as_of
FROM users u LEFT JOIN sc ON sc.user_id = u.user_id LEFT JOIN tk ON tk.user_id = u.user_id
LEFT JOIN rate r ON r.user_id = u.user_id AND r.rn = 1
