-- All weekly working hours.
SELECT teacher_id, day, time_s FROM working_hours
