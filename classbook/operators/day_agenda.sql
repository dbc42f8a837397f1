-- Sessions on the date that each user can see, with start time and cancellation flag.
WITH s AS (
    SELECT cs.session_id, cs.slot_id, cs.classroom_id, cs.teacher_id, tt.class_name, tt.teacher_id AS slot_teacher_id,
           c.name AS classroom_name, c.parent_id AS room_parent, c.manager_id,
           cs.class_date + to_seconds(cs.time_s) AS starts_at,
           EXISTS (SELECT 1 FROM cancellations x WHERE x.session_id = cs.session_id) AS cancelled
    FROM class_sessions cs LEFT JOIN timetable tt ON tt.slot_id = cs.slot_id
    LEFT JOIN classrooms c ON c.classroom_id = cs.classroom_id
    WHERE cs.class_date = {{as_of}}
)
SELECT v.user_id AS viewer_id, s.session_id, s.slot_id, s.class_name, s.classroom_name, s.teacher_id, s.starts_at, s.cancelled
FROM users v JOIN s ON
    v.role = 'ADMIN'
    OR (v.role = 'STUDENT' AND EXISTS (SELECT 1 FROM enrollments e WHERE e.student_id = v.user_id AND e.classroom_id = s.classroom_id))
    OR (v.role = 'PARENT' AND (s.room_parent = v.user_id OR EXISTS (
        SELECT 1 FROM parent_links pl JOIN enrollments e ON e.student_id = pl.student_id
        WHERE pl.parent_id = v.user_id AND e.classroom_id = s.classroom_id)))
    OR (v.role = 'TEACHER' AND s.slot_teacher_id = v.user_id)
    OR (v.role = 'MANAGER' AND s.manager_id = v.user_id)
