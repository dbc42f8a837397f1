-- Values of declared unique keys held by two or more rows; keys with a null never collide.
WITH k(table_name, key_name, key_value) AS (
    SELECT 'users', 'user_id', CAST(user_id AS VARCHAR) FROM users WHERE user_id IS NOT NULL
    UNION ALL SELECT 'users', 'username', lower(username) FROM users WHERE username IS NOT NULL
    UNION ALL SELECT 'working_hours', 'teacher_id|day|time_s', concat_ws('|', teacher_id, day, time_s) FROM working_hours
              WHERE teacher_id IS NOT NULL AND day IS NOT NULL AND time_s IS NOT NULL
    UNION ALL SELECT 'billing_accounts', 'account_id', CAST(account_id AS VARCHAR) FROM billing_accounts WHERE account_id IS NOT NULL
    UNION ALL SELECT 'billing_accounts', 'holder_id', CAST(holder_id AS VARCHAR) FROM billing_accounts
              WHERE kind = 'SUPPORT_CREDITS' AND holder_id IS NOT NULL
    UNION ALL SELECT 'billing_accounts', 'holder_id|student_id', concat_ws('|', holder_id, student_id) FROM billing_accounts
              WHERE kind = 'GENERAL_FEE' AND holder_id IS NOT NULL AND student_id IS NOT NULL
    UNION ALL SELECT 'classrooms', 'classroom_id', CAST(classroom_id AS VARCHAR) FROM classrooms WHERE classroom_id IS NOT NULL
    UNION ALL SELECT 'classrooms', 'name', lower(name) FROM classrooms WHERE name IS NOT NULL
    UNION ALL SELECT 'enrollments', 'classroom_id|student_id', concat_ws('|', classroom_id, student_id) FROM enrollments
              WHERE classroom_id IS NOT NULL AND student_id IS NOT NULL
    UNION ALL SELECT 'timetable', 'slot_id', CAST(slot_id AS VARCHAR) FROM timetable WHERE slot_id IS NOT NULL
    UNION ALL SELECT 'timetable', 'teacher_id|day|time_s', concat_ws('|', teacher_id, day, time_s) FROM timetable
              WHERE teacher_id IS NOT NULL AND day IS NOT NULL AND time_s IS NOT NULL
    UNION ALL SELECT 'timetable', 'teacher_id|date|time_s', concat_ws('|', teacher_id, strftime(date, '%Y-%m-%d'), time_s) FROM timetable
              WHERE teacher_id IS NOT NULL AND date IS NOT NULL AND time_s IS NOT NULL
    UNION ALL SELECT 'timetable', 'classroom_id|day|time_s', concat_ws('|', classroom_id, day, time_s) FROM timetable
              WHERE classroom_id IS NOT NULL AND day IS NOT NULL AND time_s IS NOT NULL
    UNION ALL SELECT 'timetable', 'classroom_id|date|time_s', concat_ws('|', classroom_id, strftime(date, '%Y-%m-%d'), time_s) FROM timetable
              WHERE classroom_id IS NOT NULL AND date IS NOT NULL AND time_s IS NOT NULL
    UNION ALL SELECT 'class_sessions', 'session_id', CAST(session_id AS VARCHAR) FROM class_sessions WHERE session_id IS NOT NULL
    UNION ALL SELECT 'class_sessions', 'classroom_id|class_date|time_s', concat_ws('|', classroom_id, strftime(class_date, '%Y-%m-%d'), time_s)
              FROM class_sessions WHERE classroom_id IS NOT NULL AND class_date IS NOT NULL AND time_s IS NOT NULL
    UNION ALL SELECT 'cancellations', 'session_id|user_id', concat_ws('|', session_id, user_id) FROM cancellations
              WHERE session_id IS NOT NULL AND user_id IS NOT NULL
    UNION ALL SELECT 'class_joins', 'session_id|user_id', concat_ws('|', session_id, user_id) FROM class_joins
              WHERE session_id IS NOT NULL AND user_id IS NOT NULL
)
SELECT table_name, key_name, key_value, count(*) AS rows FROM k GROUP BY ALL HAVING count(*) > 1
