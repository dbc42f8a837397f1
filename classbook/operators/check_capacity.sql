-- Classrooms with more distinct enrolled members than their capacity.
SELECT c.classroom_id, c.max_students, count(DISTINCT e.student_id) AS enrolled
FROM classrooms c JOIN enrollments e ON e.classroom_id = c.classroom_id
GROUP BY c.classroom_id, c.max_students
HAVING count(DISTINCT e.student_id) > c.max_students
