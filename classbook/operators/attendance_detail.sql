-- Each session with each STUDENT member of its room: the student's own join, the cancellation flag and session details.
WITH members AS (
    SELECT DISTINCT e.classroom_id, e.student_id
    FROM enrollments e JOIN users u ON u.user_id = e.student_id AND u.role = 'STUDENT'
),
first_join AS (
    SELECT session_id, user_id, min(joined_at) AS joined_at FROM class_joins GROUP BY session_id, user_id
),
subject_list AS (
    SELECT teacher_id, array_to_string(list_sort(list_distinct(list(subject))), ', ') AS subjects
    FROM teacher_subjects GROUP BY teacher_id
)
SELECT s.session_id, m.student_id, c.name AS classroom_name, tt.class_name, s.teacher_id, sl.subjects,
       s.class_date, s.time_s, j.joined_at,
       EXISTS (SELECT 1 FROM cancellations x WHERE x.session_id = s.session_id) AS cancelled
FROM class_sessions s
JOIN members m ON m.classroom_id = s.classroom_id
LEFT JOIN classrooms c ON c.classroom_id = s.classroom_id
LEFT JOIN timetable tt ON tt.slot_id = s.slot_id
LEFT JOIN subject_list sl ON sl.teacher_id = s.teacher_id
LEFT JOIN first_join j ON j.session_id = s.session_id AND j.user_id = m.student_id
