-- Reloads and redemptions of cards that have an Issue transaction.
WITH cur AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_commit_timestamp DESC, sequence_number DESC, src_version DESC, filename DESC) AS n
                   FROM (SELECT DISTINCT * FROM giftcard_txn_changes WHERE NOT coalesce(truncated, false))) WHERE n = 1
), tx AS (
    SELECT *, lag(balance) OVER (PARTITION BY giftcard_id ORDER BY created_at, id) AS opening,
           CASE WHEN command IN ('NoNSFSale', 'Adjust', 'VoidReload', 'VoidIssue') THEN -amount ELSE amount END AS signed
    FROM cur
), mv AS (SELECT *, CASE WHEN opening IS NULL THEN signed ELSE balance - opening END AS movement FROM tx),
issue AS (SELECT giftcard_id, arg_min(location_id, (created_at, id)) AS issuing_location_id
          FROM mv WHERE command = 'Issue' GROUP BY giftcard_id),
latest AS (SELECT giftcard_id, arg_max(balance, (created_at, id)) AS current_balance FROM mv GROUP BY giftcard_id)
SELECT m.id AS transaction_id, m.giftcard_id, m.command, i.issuing_location_id, m.location_id AS spending_location_id,
       m.movement, m.opening AS opening_balance, m.balance AS closing_balance, l.current_balance
FROM mv m JOIN issue i USING (giftcard_id) JOIN latest l USING (giftcard_id)
WHERE m.command IN ('Reload', 'VoidReload', 'Adjust', 'NoNSFSale', 'VoidSale')
