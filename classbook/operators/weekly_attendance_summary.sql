-- Per classroom and Monday-start week, the (session, STUDENT member) pairs by attendance status.
WITH members AS (
    SELECT DISTINCT e.classroom_id, e.student_id
    FROM enrollments e JOIN users u ON u.user_id = e.student_id AND u.role = 'STUDENT'
),
first_join AS (
    SELECT session_id, user_id, min(joined_at) AS joined_at FROM class_joins GROUP BY session_id, user_id
),
pairs AS (
    SELECT s.classroom_id, s.class_date - CAST(isodow(s.class_date) - 1 AS INTEGER) AS week_start,
           CASE WHEN EXISTS (SELECT 1 FROM cancellations x WHERE x.session_id = s.session_id) THEN 'CANCELLED'
                WHEN j.joined_at IS NULL THEN 'MISSED'
                WHEN j.joined_at > s.class_date + to_seconds(s.time_s + 600) THEN 'LATE'
                ELSE 'ON TIME' END AS status
    FROM class_sessions s
    JOIN members m ON m.classroom_id = s.classroom_id
    LEFT JOIN first_join j ON j.session_id = s.session_id AND j.user_id = m.student_id
)
SELECT classroom_id, week_start,
       count(*) FILTER (WHERE status = 'ON TIME') AS on_time,
       count(*) FILTER (WHERE status = 'LATE') AS late,
       count(*) FILTER (WHERE status = 'MISSED') AS missed,
       count(*) FILTER (WHERE status = 'CANCELLED') AS cancelled
FROM pairs GROUP BY classroom_id, week_start
