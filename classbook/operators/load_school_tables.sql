-- Rows read, written and quarantined per school table under the domain rules.
SELECT 'users' AS table_name, count(*) AS rows_read,
       count(*) FILTER (WHERE NOT q) AS rows_written, count(*) FILTER (WHERE q) AS rows_quarantined
FROM (SELECT coalesce(role NOT IN ('STUDENT', 'PARENT', 'TEACHER', 'MANAGER', 'ADMIN'), true) OR coalesce(length(username) > 40, false)
             OR coalesce(length(first_name) > 30, false) OR coalesce(length(last_name) > 30, false)
             OR coalesce(length(country) > 20, false) AS q FROM users)
UNION ALL
SELECT 'teacher_subjects', count(*), count(*) FILTER (WHERE NOT q), count(*) FILTER (WHERE q)
FROM (SELECT coalesce(length(subject) > 30, false) AS q FROM teacher_subjects)
UNION ALL
SELECT 'parent_links', count(*), count(*), 0 FROM parent_links
UNION ALL
SELECT 'working_hours', count(*), count(*) FILTER (WHERE NOT q), count(*) FILTER (WHERE q)
FROM (SELECT coalesce(day NOT BETWEEN 0 AND 6, false) OR coalesce(time_s NOT BETWEEN 0 AND 86399, false) AS q FROM working_hours)
UNION ALL
SELECT 'billing_accounts', count(*), count(*) FILTER (WHERE NOT q), count(*) FILTER (WHERE q)
FROM (SELECT coalesce(kind NOT IN ('SUPPORT_CREDITS', 'GENERAL_FEE', 'TEACHER_RATE'), true) AS q FROM billing_accounts)
UNION ALL
SELECT 'classrooms', count(*), count(*) FILTER (WHERE NOT q), count(*) FILTER (WHERE q)
FROM (SELECT coalesce(class_type NOT IN ('SUPPORT', 'GENERAL'), true) OR coalesce(length(name) > 30, false) AS q FROM classrooms)
UNION ALL
SELECT 'enrollments', count(*), count(*), 0 FROM enrollments
UNION ALL
SELECT 'timetable', count(*), count(*) FILTER (WHERE NOT q), count(*) FILTER (WHERE q)
FROM (SELECT coalesce(length(class_name) > 30, false) OR coalesce(day NOT BETWEEN 0 AND 6, false)
             OR coalesce(time_s NOT BETWEEN 0 AND 86399, false) OR ((day IS NULL) = (date IS NULL)) AS q FROM timetable)
UNION ALL
SELECT 'class_sessions', count(*), count(*) FILTER (WHERE NOT q), count(*) FILTER (WHERE q)
FROM (SELECT coalesce(time_s NOT BETWEEN 0 AND 86399, false) AS q FROM class_sessions)
UNION ALL
SELECT 'cancellations', count(*), count(*) FILTER (WHERE NOT q), count(*) FILTER (WHERE q)
FROM (SELECT coalesce(time_s NOT BETWEEN 0 AND 86399, false) AS q FROM cancellations)
UNION ALL
SELECT 'class_joins', count(*), count(*) FILTER (WHERE NOT q), count(*) FILTER (WHERE q)
FROM (SELECT coalesce(role NOT IN ('STUDENT', 'PARENT', 'TEACHER', 'MANAGER', 'ADMIN'), true)
             OR coalesce(time_s NOT BETWEEN 0 AND 86399, false) AS q FROM class_joins)
