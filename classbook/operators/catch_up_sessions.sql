-- The daily job over every date of a range: new sessions.
WITH days AS (
    SELECT CAST(d AS DATE) AS class_date FROM range({{catch_up_from}}, {{catch_up_to}} + INTERVAL 1 DAY, INTERVAL 1 DAY) r(d)
),
due AS (
    SELECT t.slot_id, t.classroom_id, t.teacher_id, t.time_s, d.class_date FROM timetable t JOIN days d
      ON t.date = d.class_date OR (t.date IS NULL AND t.day = isodow(d.class_date) - 1)
),
fresh AS (
    SELECT d.* FROM due d WHERE NOT EXISTS (
        SELECT 1 FROM class_sessions s WHERE s.classroom_id = d.classroom_id AND s.class_date = d.class_date
        AND s.time_s = d.time_s)
),
winners AS (
    SELECT * FROM fresh f WHERE NOT EXISTS (
        SELECT 1 FROM fresh g WHERE g.classroom_id = f.classroom_id AND g.class_date = f.class_date
        AND g.time_s = f.time_s AND g.slot_id < f.slot_id)
)
SELECT w.slot_id, w.class_date, w.classroom_id, w.teacher_id, nullif(c.parent_id, 0) AS parent_id, w.time_s,
       (SELECT coalesce(max(session_id), 0) FROM class_sessions) + row_number() OVER (ORDER BY w.slot_id, w.class_date) AS session_id
FROM winners w LEFT JOIN classrooms c ON c.classroom_id = w.classroom_id
