-- Teachers and students who are due in two or more slots at the same date and time.
WITH due AS ({{include:slots_due}}),
people AS (
    SELECT teacher_id AS user_id, due_date, time_s, slot_id FROM due
    UNION
    SELECT e.student_id, d.due_date, d.time_s, d.slot_id
    FROM due d JOIN enrollments e USING (classroom_id) JOIN users u ON u.user_id = e.student_id AND u.role = 'STUDENT'
)
SELECT user_id, due_date, time_s, list(slot_id ORDER BY slot_id) AS slot_ids
FROM people WHERE user_id IS NOT NULL AND time_s IS NOT NULL GROUP BY user_id, due_date, time_s HAVING count(*) > 1
