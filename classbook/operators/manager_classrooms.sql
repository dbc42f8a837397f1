-- Rooms managed by MANAGER users.
SELECT DISTINCT c.manager_id, c.classroom_id FROM classrooms c
JOIN users u ON u.user_id = c.manager_id AND u.role = 'MANAGER'
