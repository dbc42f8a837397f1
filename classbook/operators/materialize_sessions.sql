-- The daily job for one date: due slots without a stored session, lowest slot per room and time and the ids after the largest stored one.
WITH due AS (
    SELECT t.slot_id, t.classroom_id, t.teacher_id, t.time_s FROM timetable t
    WHERE t.date = {{session_date}} OR (t.date IS NULL AND t.day = isodow({{session_date}}) - 1)
),
fresh AS (
    SELECT d.* FROM due d WHERE NOT EXISTS (
        SELECT 1 FROM class_sessions s WHERE s.classroom_id = d.classroom_id AND s.class_date = {{session_date}}
        AND s.time_s = d.time_s)
),
winners AS (
    SELECT * FROM fresh f WHERE NOT EXISTS (
        SELECT 1 FROM fresh g WHERE g.classroom_id = f.classroom_id AND g.time_s = f.time_s AND g.slot_id < f.slot_id)
)
SELECT w.slot_id, w.classroom_id, w.teacher_id, nullif(c.parent_id, 0) AS parent_id, {{session_date}} AS class_date, w.time_s,
       (SELECT coalesce(max(session_id), 0) FROM class_sessions) + row_number() OVER (ORDER BY w.slot_id) AS session_id
FROM winners w LEFT JOIN classrooms c ON c.classroom_id = w.classroom_id
