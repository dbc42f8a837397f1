-- Rooms a parent sees: a linked child's or an owned room, if the room has a parent-linked student.
WITH bookable AS (
    SELECT DISTINCT e.classroom_id FROM enrollments e WHERE e.student_id IN (SELECT student_id FROM parent_links)
),
pairs AS (
    SELECT pl.parent_id, e.classroom_id FROM parent_links pl JOIN enrollments e ON e.student_id = pl.student_id
    UNION SELECT parent_id, classroom_id FROM classrooms WHERE parent_id IS NOT NULL
)
SELECT DISTINCT parent_id, classroom_id FROM pairs
WHERE parent_id <> 0 AND classroom_id IN (SELECT classroom_id FROM bookable)
