-- Classroom creation requests: normalised fields and the first failing rule; the first claim on a name wins.
WITH r AS (
    SELECT DISTINCT ON (request_id) request_id, CASE WHEN json_valid(body) THEN body END AS j
    FROM api_requests WHERE route = '/user/insert/classroom'
),
f AS (
    SELECT request_id, coalesce(json_type(j) = 'OBJECT', false) AS obj,
           CASE WHEN json_type(j, '$.classroomName') = 'VARCHAR' THEN json_extract_string(j, '$.classroomName') END AS name,
           upper(CASE WHEN json_type(j, '$.classtype') = 'VARCHAR' THEN json_extract_string(j, '$.classtype') END) AS class_type,
           CAST(CASE WHEN json_type(j, '$.maxStudents') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.maxStudents') AS BIGINT)
                WHEN json_type(j, '$.maxStudents') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.maxStudents'), '[0-9]+')
                THEN TRY_CAST(json_extract_string(j, '$.maxStudents') AS BIGINT) END AS INTEGER) AS max_students,
           CASE WHEN json_type(j, '$.managerID') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.managerID') AS BIGINT)
                WHEN json_type(j, '$.managerID') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.managerID'), '[0-9]+')
                THEN TRY_CAST(json_extract_string(j, '$.managerID') AS BIGINT) END AS manager_id,
           nullif(CASE WHEN json_type(j, '$.parentID') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.parentID') AS BIGINT)
                WHEN json_type(j, '$.parentID') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.parentID'), '[0-9]+')
                THEN TRY_CAST(json_extract_string(j, '$.parentID') AS BIGINT) END, 0) AS parent_id
    FROM r
),
p AS (
    SELECT f.*,
           CASE WHEN NOT obj THEN 'malformed'
                WHEN coalesce(name, '') = '' OR max_students IS NULL OR manager_id IS NULL THEN 'missing_field'
                WHEN class_type IS NULL OR class_type NOT IN ('SUPPORT', 'GENERAL') THEN 'bad_type'
                WHEN class_type = 'SUPPORT' AND (parent_id IS NULL OR max_students <> 1) THEN 'bad_support' END AS pre
    FROM f
),
d AS (
    SELECT p.*, coalesce(pre, CASE WHEN EXISTS (SELECT 1 FROM classrooms c WHERE lower(c.name) = lower(p.name))
                                     OR EXISTS (SELECT 1 FROM p p2 WHERE p2.pre IS NULL AND lower(p2.name) = lower(p.name)
                                                AND p2.request_id < p.request_id) THEN 'name_taken' END) AS reason
    FROM p
)
SELECT request_id, name, class_type, max_students, parent_id, reason IS NULL AS accepted, reason FROM d
