-- Ids that must name a user of a given role but do not, and joiners whose stated role is not their own.
WITH refs(table_name, column_name, id, required) AS (
    SELECT 'teacher_subjects', 'teacher_id', teacher_id, 'TEACHER' FROM teacher_subjects
    UNION ALL SELECT 'teacher_subjects', 'manager_id', manager_id, 'MANAGER' FROM teacher_subjects
    UNION ALL SELECT 'parent_links', 'parent_id', parent_id, 'PARENT' FROM parent_links
    UNION ALL SELECT 'parent_links', 'student_id', student_id, 'STUDENT' FROM parent_links
    UNION ALL SELECT 'billing_accounts', 'holder_id', holder_id, 'PARENT' FROM billing_accounts
              WHERE kind IN ('SUPPORT_CREDITS', 'GENERAL_FEE')
    UNION ALL SELECT 'billing_accounts', 'student_id', student_id, 'STUDENT' FROM billing_accounts WHERE kind = 'GENERAL_FEE'
    UNION ALL SELECT 'enrollments', 'student_id', student_id, 'STUDENT' FROM enrollments
)
SELECT r.table_name, r.column_name, r.id, count(*) AS rows
FROM refs r LEFT JOIN users u ON u.user_id = r.id
WHERE r.id IS NOT NULL AND (u.user_id IS NULL OR u.role <> r.required)
GROUP BY r.table_name, r.column_name, r.id
UNION ALL
SELECT 'class_joins', 'role', j.user_id, count(*)
FROM class_joins j LEFT JOIN users u ON u.user_id = j.user_id
WHERE u.user_id IS NULL OR u.role <> j.role
GROUP BY j.user_id
