-- Rows breaking column domains: codes, length limits, weekday and time ranges, day-or-date.
WITH v(table_name, column_name, rule) AS (
    SELECT 'users', 'role', 'enum' FROM users WHERE role IS NULL OR role NOT IN ('STUDENT', 'PARENT', 'TEACHER', 'MANAGER', 'ADMIN')
    UNION ALL SELECT 'users', 'username', 'too_long' FROM users WHERE length(username) > 40
    UNION ALL SELECT 'users', 'first_name', 'too_long' FROM users WHERE length(first_name) > 30
    UNION ALL SELECT 'users', 'last_name', 'too_long' FROM users WHERE length(last_name) > 30
    UNION ALL SELECT 'users', 'country', 'too_long' FROM users WHERE length(country) > 20
    UNION ALL SELECT 'teacher_subjects', 'subject', 'too_long' FROM teacher_subjects WHERE length(subject) > 30
    UNION ALL SELECT 'classrooms', 'class_type', 'enum' FROM classrooms WHERE class_type IS NULL OR class_type NOT IN ('SUPPORT', 'GENERAL')
    UNION ALL SELECT 'classrooms', 'name', 'too_long' FROM classrooms WHERE length(name) > 30
    UNION ALL SELECT 'timetable', 'class_name', 'too_long' FROM timetable WHERE length(class_name) > 30
    UNION ALL SELECT 'timetable', 'day', 'bad_day' FROM timetable WHERE day NOT BETWEEN 0 AND 6
    UNION ALL SELECT 'timetable', 'time_s', 'bad_time' FROM timetable WHERE time_s NOT BETWEEN 0 AND 86399
    UNION ALL SELECT 'timetable', 'day|date', 'day_and_date' FROM timetable WHERE (day IS NULL) = (date IS NULL)
    UNION ALL SELECT 'working_hours', 'day', 'bad_day' FROM working_hours WHERE day NOT BETWEEN 0 AND 6
    UNION ALL SELECT 'working_hours', 'time_s', 'bad_time' FROM working_hours WHERE time_s NOT BETWEEN 0 AND 86399
    UNION ALL SELECT 'billing_accounts', 'kind', 'enum' FROM billing_accounts
              WHERE kind IS NULL OR kind NOT IN ('SUPPORT_CREDITS', 'GENERAL_FEE', 'TEACHER_RATE')
    UNION ALL SELECT 'class_joins', 'role', 'enum' FROM class_joins
              WHERE role IS NULL OR role NOT IN ('STUDENT', 'PARENT', 'TEACHER', 'MANAGER', 'ADMIN')
    UNION ALL SELECT 'class_joins', 'time_s', 'bad_time' FROM class_joins WHERE time_s NOT BETWEEN 0 AND 86399
)
SELECT table_name, column_name, rule, count(*) AS rows FROM v GROUP BY ALL
