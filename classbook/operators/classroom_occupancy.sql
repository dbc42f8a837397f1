-- Distinct enrolled members per classroom against its capacity.
SELECT c.classroom_id, c.max_students, count(DISTINCT e.student_id) AS enrolled,
       c.max_students - count(DISTINCT e.student_id) AS free_seats,
       count(DISTINCT e.student_id) > c.max_students AS over_capacity
FROM classrooms c LEFT JOIN enrollments e ON e.classroom_id = c.classroom_id
GROUP BY c.classroom_id, c.max_students
