-- Working hours not blocked by any slot of the teacher on that weekday and time.
SELECT w.teacher_id, w.day, w.time_s FROM working_hours w
WHERE NOT EXISTS (
    SELECT 1 FROM timetable t WHERE t.teacher_id = w.teacher_id AND t.time_s = w.time_s
      AND coalesce(t.day, isodow(t.date) - 1) = w.day)
