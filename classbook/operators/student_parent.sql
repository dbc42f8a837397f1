-- One parent per STUDENT user: the lowest linked parent id, or null.
SELECT u.user_id AS student_id, (SELECT min(pl.parent_id) FROM parent_links pl WHERE pl.student_id = u.user_id) AS parent_id
FROM users u WHERE u.role = 'STUDENT'
