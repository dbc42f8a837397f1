-- Credit top-ups: malformed, refused without an account, else the account balance plus all accepted top-ups.
WITH r AS (
    SELECT DISTINCT ON (request_id) request_id, CASE WHEN json_valid(body) THEN body END AS j
    FROM api_requests WHERE route = '/portal/topup'
),
p AS (
    SELECT request_id,
           CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.Parentid') IN ('UBIGINT', 'BIGINT')
                THEN TRY_CAST(json_extract_string(j, '$.Parentid') AS BIGINT) END AS parent_id,
           CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.classesAdded') IN ('UBIGINT', 'BIGINT')
                THEN TRY_CAST(json_extract_string(j, '$.classesAdded') AS BIGINT) END AS added
    FROM r
),
acc AS (
    SELECT holder_id, arg_min(credits, account_id) AS credits FROM billing_accounts
    WHERE kind = 'SUPPORT_CREDITS' GROUP BY holder_id
),
d AS (
    SELECT p.*, a.credits,
           CASE WHEN p.parent_id IS NULL OR p.added IS NULL THEN 'malformed'
                WHEN a.holder_id IS NULL THEN 'no_account' END AS reason
    FROM p LEFT JOIN acc a ON a.holder_id = p.parent_id
)
SELECT request_id, parent_id, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN CAST(credits + sum(added) FILTER (WHERE reason IS NULL) OVER (PARTITION BY parent_id) AS INTEGER) END AS new_balance
FROM d
