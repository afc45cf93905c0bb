-- Gift cards issued, with the issuing check when there is one.
WITH cur AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_commit_timestamp DESC, sequence_number DESC, src_version DESC, filename DESC) AS n
                   FROM (SELECT DISTINCT * FROM giftcard_txn_changes WHERE NOT coalesce(truncated, false))) WHERE n = 1
), tx AS (
    SELECT *, lag(balance) OVER (PARTITION BY giftcard_id ORDER BY created_at, id) AS opening,
           CASE WHEN command IN ('NoNSFSale', 'Adjust', 'VoidReload', 'VoidIssue') THEN -amount ELSE amount END AS signed
    FROM cur
), mv AS (SELECT *, CASE WHEN opening IS NULL THEN signed ELSE balance - opening END AS movement FROM tx)
SELECT id AS transaction_id, giftcard_id, account, location_id, created_at, amount,
       try_cast(pos_check_id AS BIGINT) AS pos_check_id, try_cast(pos_check_id AS BIGINT) IS NULL AS imported
FROM mv WHERE command = 'Issue'
