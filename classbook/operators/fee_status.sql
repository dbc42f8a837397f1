-- Group fee accounts paid up on the date, once for the holder and once for the student.
SELECT holder_id AS viewer_id, account_id, student_id, paid_till, amount FROM billing_accounts
WHERE kind = 'GENERAL_FEE' AND paid_till >= {{as_of}} AND holder_id IS NOT NULL
UNION
SELECT student_id AS viewer_id, account_id, student_id, paid_till, amount FROM billing_accounts
WHERE kind = 'GENERAL_FEE' AND paid_till >= {{as_of}} AND student_id IS NOT NULL
