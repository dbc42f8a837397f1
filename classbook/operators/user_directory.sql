-- Every referenced user id with its display name and role, empty strings for unknown ids.
WITH ids AS (
    SELECT parent_id AS user_id FROM parent_links UNION SELECT student_id FROM parent_links
    UNION SELECT student_id FROM enrollments UNION SELECT user_id FROM class_joins UNION SELECT user_id FROM cancellations
)
SELECT i.user_id, coalesce(u.first_name || ' ' || u.last_name, '') AS full_name, coalesce(u.role, '') AS role
FROM ids i LEFT JOIN users u ON u.user_id = i.user_id
WHERE i.user_id IS NOT NULL
