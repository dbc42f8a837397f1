-- Slots due on each date of the term: one-off by date, weekly by Monday-0 weekday.
WITH days AS (SELECT CAST(d AS DATE) AS due_date FROM range({{term_start}}, {{term_end}} + INTERVAL 1 DAY, INTERVAL 1 DAY) r(d))
SELECT t.slot_id, d.due_date, t.classroom_id, t.teacher_id, t.time_s
FROM timetable t JOIN days d
  ON t.date = d.due_date OR (t.date IS NULL AND t.day = isodow(d.due_date) - 1)
