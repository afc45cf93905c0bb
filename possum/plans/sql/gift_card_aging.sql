-- Cards with a positive balance: age, issued, reloaded and redeemed totals,
-- as of the day after the newest transaction.
WITH cur AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_commit_timestamp DESC, sequence_number DESC, src_version DESC, filename DESC) AS n
                   FROM (SELECT DISTINCT * FROM giftcard_txn_changes WHERE NOT coalesce(truncated, false))) WHERE n = 1
), tx AS (
    SELECT *, lag(balance) OVER (PARTITION BY giftcard_id ORDER BY created_at, id) AS opening,
           CASE WHEN command IN ('NoNSFSale', 'Adjust', 'VoidReload', 'VoidIssue') THEN -amount ELSE amount END AS signed
    FROM cur
), as_of_day AS (SELECT max(CAST(created_at AS DATE)) + 1 AS d FROM cur),
mv AS (
    SELECT tx.*, CASE WHEN opening IS NULL THEN signed ELSE balance - opening END AS movement,
           row_number() OVER (PARTITION BY giftcard_id ORDER BY created_at DESC, id DESC) AS last_n
    FROM tx, as_of_day WHERE CAST(created_at AS DATE) < as_of_day.d
)
SELECT giftcard_id, max(CASE WHEN last_n = 1 THEN account END) AS account,
       max(CASE WHEN last_n = 1 THEN merchant_id END) AS merchant_id, min(created_at) AS first_at,
       CAST(date_diff('day', CAST(min(created_at) AS DATE), (SELECT d FROM as_of_day)) AS INTEGER) AS age_days,
       coalesce(sum(CASE WHEN command IN ('Issue', 'VoidIssue') THEN movement END), 0) AS issued,
       coalesce(sum(CASE WHEN command IN ('Reload', 'VoidReload') THEN movement END), 0) AS reloaded,
       coalesce(-sum(CASE WHEN command IN ('Adjust', 'NoNSFSale', 'VoidSale') THEN movement END), 0) AS redeemed,
       max(CASE WHEN last_n = 1 THEN balance END) AS balance,
       max(CASE WHEN command IN ('Adjust', 'NoNSFSale', 'VoidSale') THEN created_at END) AS last_redeemed_at
FROM mv GROUP BY giftcard_id
HAVING max(CASE WHEN last_n = 1 THEN balance END) > 0
