-- Current gift-card transactions with signed amount and the card's opening balance.
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_commit_timestamp DESC, sequence_number DESC,
                                                            src_version DESC, filename DESC) AS newest
        FROM (SELECT DISTINCT * FROM giftcard_txn_changes WHERE NOT coalesce(truncated, false)))
    WHERE newest = 1
)
SELECT id AS transaction_id, giftcard_id, account, merchant_id, try_cast(pos_check_id AS BIGINT) AS pos_check_id,
       location_id, command, amount,
       CASE WHEN command IN ('NoNSFSale', 'Adjust', 'VoidReload', 'VoidIssue') THEN -amount ELSE amount END AS signed_amount,
       lag(balance) OVER (PARTITION BY giftcard_id ORDER BY created_at, id) AS opening_balance,
       balance AS closing_balance, created_at
FROM cur
