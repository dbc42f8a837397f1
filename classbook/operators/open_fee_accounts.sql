-- Linked PARENT/STUDENT pairs, the student in a GENERAL room, with no group fee account yet.
SELECT DISTINCT pl.parent_id, pl.student_id, CAST({{as_of}} + INTERVAL 2 DAY AS DATE) AS paid_till, 120 AS amount
FROM parent_links pl
JOIN users p ON p.user_id = pl.parent_id AND p.role = 'PARENT'
JOIN users s ON s.user_id = pl.student_id AND s.role = 'STUDENT'
WHERE EXISTS (SELECT 1 FROM enrollments e JOIN classrooms c ON c.classroom_id = e.classroom_id
              WHERE e.student_id = pl.student_id AND c.class_type = 'GENERAL')
  AND NOT EXISTS (SELECT 1 FROM billing_accounts b WHERE b.kind = 'GENERAL_FEE'
                  AND b.holder_id = pl.parent_id AND b.student_id = pl.student_id)
