-- The data part of login: role, one-to-one family flag, and for students whether group fees are paid.
WITH owners AS (
    SELECT DISTINCT parent_id FROM classrooms
    WHERE class_type = 'SUPPORT' AND parent_id IN (SELECT parent_id FROM parent_links)
),
family AS (
    SELECT parent_id AS user_id FROM owners
    UNION SELECT student_id FROM parent_links WHERE parent_id IN (SELECT parent_id FROM owners)
),
latest AS (SELECT student_id, max(paid_till) AS paid_till FROM billing_accounts WHERE kind = 'GENERAL_FEE' GROUP BY student_id)
SELECT u.user_id, u.role, EXISTS (SELECT 1 FROM family f WHERE f.user_id = u.user_id) AS has_support_class,
       CASE WHEN u.role = 'STUDENT' THEN coalesce(l.paid_till >= {{as_of}}, false) END AS fees_paid
FROM users u LEFT JOIN latest l ON l.student_id = u.user_id
