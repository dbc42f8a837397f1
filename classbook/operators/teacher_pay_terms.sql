-- Per teacher, the rate account with the latest last_paid (higher rate on a tie).
WITH ranked AS (
    SELECT holder_id, rate, last_paid,
           row_number() OVER (PARTITION BY holder_id ORDER BY last_paid DESC NULLS LAST, rate DESC NULLS LAST) AS rn
    FROM billing_accounts WHERE kind = 'TEACHER_RATE'
)
SELECT u.user_id AS teacher_id, r.rate, r.last_paid
FROM users u LEFT JOIN ranked r ON r.holder_id = u.user_id AND r.rn = 1
WHERE u.role = 'TEACHER'
