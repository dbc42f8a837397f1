-- Rooms each user may book into, among rooms with a parent-linked student.
WITH bookable AS (SELECT DISTINCT classroom_id FROM enrollments WHERE student_id IN (SELECT student_id FROM parent_links))
SELECT DISTINCT v.user_id AS viewer_id, c.classroom_id, c.name
FROM users v JOIN classrooms c ON c.classroom_id IN (SELECT classroom_id FROM bookable)
WHERE v.role = 'ADMIN'
   OR (v.role = 'STUDENT' AND EXISTS (SELECT 1 FROM enrollments e WHERE e.student_id = v.user_id AND e.classroom_id = c.classroom_id))
   OR (v.role = 'PARENT' AND (c.parent_id = v.user_id OR EXISTS (
        SELECT 1 FROM parent_links pl JOIN enrollments e ON e.student_id = pl.student_id
        WHERE pl.parent_id = v.user_id AND e.classroom_id = c.classroom_id)))
   OR (v.role = 'MANAGER' AND c.manager_id = v.user_id)
