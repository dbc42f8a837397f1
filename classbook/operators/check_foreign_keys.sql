-- Non-null references to rows that do not exist, counted per referencing table, column and id.
WITH refs(table_name, column_name, id, target) AS (
    SELECT 'teacher_subjects', 'teacher_id', teacher_id, 'users' FROM teacher_subjects
    UNION ALL SELECT 'working_hours', 'teacher_id', teacher_id, 'users' FROM working_hours
    UNION ALL SELECT 'billing_accounts', 'holder_id', holder_id, 'users' FROM billing_accounts WHERE kind = 'TEACHER_RATE'
    UNION ALL SELECT 'enrollments', 'student_id', student_id, 'users' FROM enrollments
    UNION ALL SELECT 'timetable', 'teacher_id', teacher_id, 'users' FROM timetable
    UNION ALL SELECT 'cancellations', 'user_id', user_id, 'users' FROM cancellations
    UNION ALL SELECT 'class_joins', 'user_id', user_id, 'users' FROM class_joins
    UNION ALL SELECT 'enrollments', 'classroom_id', classroom_id, 'classrooms' FROM enrollments
    UNION ALL SELECT 'timetable', 'classroom_id', classroom_id, 'classrooms' FROM timetable
    UNION ALL SELECT 'class_joins', 'classroom_id', classroom_id, 'classrooms' FROM class_joins
    UNION ALL SELECT 'cancellations', 'slot_id', slot_id, 'timetable' FROM cancellations
    UNION ALL SELECT 'class_joins', 'slot_id', slot_id, 'timetable' FROM class_joins
    UNION ALL SELECT 'cancellations', 'session_id', session_id, 'class_sessions' FROM cancellations
    UNION ALL SELECT 'class_joins', 'session_id', session_id, 'class_sessions' FROM class_joins
)
SELECT table_name, column_name, id, count(*) AS rows FROM refs r
WHERE id IS NOT NULL AND NOT (
       (target = 'users' AND EXISTS (SELECT 1 FROM users u WHERE u.user_id = r.id))
    OR (target = 'classrooms' AND EXISTS (SELECT 1 FROM classrooms c WHERE c.classroom_id = r.id))
    OR (target = 'timetable' AND EXISTS (SELECT 1 FROM timetable t WHERE t.slot_id = r.id))
    OR (target = 'class_sessions' AND EXISTS (SELECT 1 FROM class_sessions s WHERE s.session_id = r.id)))
GROUP BY table_name, column_name, id
