-- Every slot with its sessions and their cancellations, keeping those without any.
SELECT t.slot_id, s.session_id, s.class_date, s.time_s, x.user_id AS cancelled_by, x.cancelled_at
FROM timetable t
LEFT JOIN class_sessions s ON s.slot_id = t.slot_id
LEFT JOIN (SELECT DISTINCT session_id, user_id, cancelled_at FROM cancellations) x ON x.session_id = s.session_id
