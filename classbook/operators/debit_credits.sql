-- One-to-one bookings charged in request order per parent while the balance lasts.
WITH r AS (
    SELECT DISTINCT ON (request_id) request_id, CASE WHEN json_valid(body) THEN body END AS j
    FROM api_requests WHERE route IN ('/portal/insert/class/timetable', '/portal/insert/class/timetable/support')
),
b AS (
    SELECT r.request_id, c.parent_id
    FROM r JOIN classrooms c ON c.class_type = 'SUPPORT' AND c.parent_id IS NOT NULL AND c.classroom_id =
        CASE WHEN json_type(j, '$.classroom') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.classroom') AS BIGINT)
             WHEN json_type(j, '$.classroom') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.classroom'), '[0-9]+')
             THEN TRY_CAST(json_extract_string(j, '$.classroom') AS BIGINT) END
    WHERE json_type(j) = 'OBJECT'
),
acc AS (
    SELECT holder_id, arg_min(credits, account_id) AS credits FROM billing_accounts
    WHERE kind = 'SUPPORT_CREDITS' GROUP BY holder_id
),
n AS (SELECT b.*, row_number() OVER (PARTITION BY parent_id ORDER BY request_id) AS k FROM b)
SELECT n.request_id, n.parent_id, coalesce(n.k <= a.credits, false) AS charged,
       CAST(a.credits - least(n.k, greatest(a.credits, 0)) AS INTEGER) AS balance_after
FROM n LEFT JOIN acc a ON a.holder_id = n.parent_id
