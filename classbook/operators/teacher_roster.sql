-- Teachers with relevant slots for each parent, manager and admin, one row per subject row.
WITH teaching AS (SELECT DISTINCT teacher_id FROM timetable),
bookable AS (SELECT DISTINCT classroom_id FROM enrollments WHERE student_id IN (SELECT student_id FROM parent_links)),
pairs AS (
    SELECT v.user_id AS viewer_id, t.teacher_id FROM users v
    JOIN parent_links pl ON v.role = 'PARENT' AND pl.parent_id = v.user_id
    JOIN enrollments e ON e.student_id = pl.student_id JOIN timetable t ON t.classroom_id = e.classroom_id
    UNION
    SELECT v.user_id, t.teacher_id FROM users v JOIN classrooms c ON v.role = 'MANAGER' AND c.manager_id = v.user_id
    JOIN timetable t ON t.classroom_id = c.classroom_id WHERE c.classroom_id IN (SELECT classroom_id FROM bookable)
    UNION
    SELECT v.user_id, ts.teacher_id FROM users v JOIN teacher_subjects ts ON v.role = 'MANAGER' AND ts.manager_id = v.user_id
    UNION
    SELECT v.user_id, t.teacher_id FROM users v JOIN teaching t ON v.role = 'ADMIN'
)
SELECT DISTINCT p.viewer_id, p.teacher_id, u.first_name || ' ' || u.last_name AS name, ts.subject
FROM pairs p JOIN teaching USING (teacher_id) JOIN teacher_subjects ts ON ts.teacher_id = p.teacher_id
JOIN users u ON u.user_id = p.teacher_id
