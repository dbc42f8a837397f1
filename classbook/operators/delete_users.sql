-- Deleting deactivated users: refused when unknown or still referenced; otherwise their working hours go too.
WITH ids AS (SELECT DISTINCT user_id FROM users WHERE NOT active),
refs AS (
    SELECT teacher_id AS user_id FROM teacher_subjects
    UNION SELECT holder_id FROM billing_accounts WHERE kind = 'TEACHER_RATE'
    UNION SELECT student_id FROM enrollments UNION SELECT teacher_id FROM timetable
    UNION SELECT user_id FROM cancellations UNION SELECT user_id FROM class_joins
),
d AS (
    SELECT i.user_id,
           CASE WHEN NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = i.user_id) THEN 'unknown'
                WHEN EXISTS (SELECT 1 FROM refs r WHERE r.user_id = i.user_id) THEN 'referenced' END AS reason
    FROM ids i
)
SELECT d.user_id, d.reason IS NULL AS deleted, d.reason,
       CASE WHEN d.reason IS NULL THEN (SELECT count(*) FROM working_hours w WHERE w.teacher_id = d.user_id) ELSE 0 END AS hours_removed
FROM d
