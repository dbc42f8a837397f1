-- Teacher-subject rows of known users with the teacher's account details.
SELECT ts.teacher_id, ts.subject, ts.manager_id, u.username, u.first_name, u.last_name
FROM teacher_subjects ts JOIN users u ON u.user_id = ts.teacher_id
