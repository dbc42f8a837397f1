-- Catalog subject, teacher and free weekly hour; one null-hour row for a fully booked teacher.
WITH catalog(code, idx) AS (VALUES ('MATHEMATICS', 0), ('ENGLISH', 1), ('BIOLOGY', 2), ('CHEMISTRY', 3), ('PHYSICS', 4),
    ('HISTORY', 5), ('GEOGRAPHY', 6), ('ECONOMICS', 7), ('COMPUTER SCIENCE', 8), ('PHYSICAL EDUCATION', 9),
    ('LITERATURE', 10), ('PSYCHOLOGY', 11), ('BUSINESS STUDIES', 12), ('ENVIRONMENTAL SCIENCE', 13),
    ('HEALTH EDUCATION', 14), ('PHILOSOPHY', 15)),
teaching AS (SELECT DISTINCT c.idx, c.code, ts.teacher_id FROM teacher_subjects ts JOIN catalog c ON c.code = ts.subject),
free AS (
    SELECT w.teacher_id, w.day, w.time_s FROM working_hours w
    WHERE NOT EXISTS (SELECT 1 FROM timetable t WHERE t.teacher_id = w.teacher_id AND t.time_s = w.time_s
                      AND coalesce(t.day, isodow(t.date) - 1) = w.day)
)
SELECT t.idx AS subject_index, upper(substr(t.code, 1, 1)) || lower(substr(t.code, 2)) AS subject, t.teacher_id,
       u.username AS teacher_name, f.day, f.time_s
FROM teaching t LEFT JOIN users u ON u.user_id = t.teacher_id LEFT JOIN free f ON f.teacher_id = t.teacher_id
