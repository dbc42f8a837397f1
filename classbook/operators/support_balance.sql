-- Credits seen by each linked parent holding an account, and by their children (lowest such parent).
WITH acc AS (
    SELECT holder_id AS parent_id, arg_min(credits, account_id) AS credits
    FROM billing_accounts WHERE kind = 'SUPPORT_CREDITS' GROUP BY holder_id
),
pa AS (SELECT parent_id, credits FROM acc WHERE parent_id IN (SELECT parent_id FROM parent_links)),
child AS (
    SELECT pl.student_id AS viewer_id, min(pl.parent_id) AS parent_id
    FROM parent_links pl JOIN pa ON pa.parent_id = pl.parent_id GROUP BY pl.student_id
)
SELECT parent_id AS viewer_id, parent_id, credits FROM pa
UNION ALL
SELECT c.viewer_id, c.parent_id, pa.credits FROM child c JOIN pa ON pa.parent_id = c.parent_id
WHERE c.viewer_id NOT IN (SELECT parent_id FROM pa)
