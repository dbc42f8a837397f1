-- Rooms each STUDENT user is enrolled in.
SELECT DISTINCT e.student_id, e.classroom_id FROM enrollments e
JOIN users u ON u.user_id = e.student_id AND u.role = 'STUDENT'
