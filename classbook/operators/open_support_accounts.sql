-- Parents named in one-to-one sign-ups: opened with 2 credits, or their existing balance.
WITH r AS (
    SELECT DISTINCT ON (request_id) request_id, CASE WHEN json_valid(body) THEN body END AS j
    FROM api_requests WHERE route = '/user/insert/student/support'
),
named AS (
    SELECT DISTINCT u.user_id AS parent_id
    FROM r JOIN users u ON u.role = 'PARENT' AND u.user_id =
        CASE WHEN json_type(j, '$.parentID') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.parentID') AS BIGINT)
             WHEN json_type(j, '$.parentID') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.parentID'), '[0-9]+')
             THEN TRY_CAST(json_extract_string(j, '$.parentID') AS BIGINT) END
    WHERE json_type(j) = 'OBJECT'
),
acc AS (
    SELECT holder_id, arg_min(credits, account_id) AS credits FROM billing_accounts
    WHERE kind = 'SUPPORT_CREDITS' GROUP BY holder_id
)
SELECT n.parent_id, a.holder_id IS NULL AS opened, coalesce(a.credits, 2) AS credits
FROM named n LEFT JOIN acc a ON a.holder_id = n.parent_id
