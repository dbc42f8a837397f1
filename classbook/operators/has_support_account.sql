-- Students: a linked parent holds a credit account; parents: linked and holding one; others null.
WITH holders AS (SELECT DISTINCT holder_id FROM billing_accounts WHERE kind = 'SUPPORT_CREDITS')
SELECT u.user_id, u.role,
       CASE WHEN u.role = 'STUDENT' THEN EXISTS (
                SELECT 1 FROM parent_links pl JOIN holders h ON h.holder_id = pl.parent_id WHERE pl.student_id = u.user_id)
            WHEN u.role = 'PARENT' THEN EXISTS (SELECT 1 FROM parent_links pl WHERE pl.parent_id = u.user_id)
                 AND EXISTS (SELECT 1 FROM holders h WHERE h.holder_id = u.user_id)
       END AS flag
FROM users u
