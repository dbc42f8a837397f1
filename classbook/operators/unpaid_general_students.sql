-- Group-class students whose latest fee date is before the date, or who never paid.
WITH candidates AS (
    SELECT DISTINCT e.student_id FROM enrollments e
    JOIN classrooms c ON c.classroom_id = e.classroom_id AND c.class_type = 'GENERAL'
    JOIN users u ON u.user_id = e.student_id AND u.role = 'STUDENT'
),
latest AS (SELECT student_id, max(paid_till) AS paid_till FROM billing_accounts WHERE kind = 'GENERAL_FEE' GROUP BY student_id)
SELECT c.student_id, l.paid_till, CAST({{as_of}} - l.paid_till AS INTEGER) AS days_overdue
FROM candidates c LEFT JOIN latest l ON l.student_id = c.student_id
WHERE l.paid_till IS NULL OR l.paid_till < {{as_of}}
