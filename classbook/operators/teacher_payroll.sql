-- What each teacher is owed: classes joined since the last payment, one hour each.
WITH ranked AS (
    SELECT holder_id, last_paid, rate,
           row_number() OVER (PARTITION BY holder_id ORDER BY last_paid DESC NULLS LAST, rate DESC NULLS LAST) AS n
    FROM billing_accounts WHERE kind = 'TEACHER_RATE'
), counted AS (
    SELECT a.holder_id AS teacher_id, a.last_paid, a.rate,
           (SELECT count(DISTINCT j.session_id) FROM class_joins j
            WHERE j.user_id = a.holder_id AND j.class_date <= {{as_of}} AND (a.last_paid IS NULL OR j.class_date > a.last_paid)) AS classes
    FROM ranked a WHERE n = 1 AND a.holder_id IN (SELECT user_id FROM users WHERE role = 'TEACHER')
)
SELECT teacher_id, last_paid, rate, classes, CAST(classes * rate AS DECIMAL(20, 2)) AS amount FROM counted
