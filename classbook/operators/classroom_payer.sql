-- Per room: one-to-one or not, and the parent who pays (0 for non-SUPPORT rooms).
SELECT classroom_id, coalesce(class_type = 'SUPPORT', false) AS is_support,
       CASE WHEN class_type = 'SUPPORT' THEN parent_id ELSE 0 END AS payer_id
FROM classrooms
