-- Users whose family owns a SUPPORT room: linked parents owning one and all their children.
WITH owners AS (
    SELECT DISTINCT parent_id FROM classrooms
    WHERE class_type = 'SUPPORT' AND parent_id IN (SELECT parent_id FROM parent_links)
),
family AS (
    SELECT parent_id AS user_id FROM owners
    UNION SELECT student_id FROM parent_links WHERE parent_id IN (SELECT parent_id FROM owners)
)
SELECT u.user_id, EXISTS (SELECT 1 FROM family f WHERE f.user_id = u.user_id) AS flag FROM users u
