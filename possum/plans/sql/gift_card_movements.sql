-- Reload and redemption per gift-card transaction on current Closed, non-training checks.
WITH cur AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_commit_timestamp DESC, sequence_number DESC, src_version DESC, filename DESC) AS n
                   FROM (SELECT DISTINCT * FROM giftcard_txn_changes WHERE NOT coalesce(truncated, false))) WHERE n = 1
), tx AS (
    SELECT *, lag(balance) OVER (PARTITION BY giftcard_id ORDER BY created_at, id) AS opening,
           CASE WHEN command IN ('NoNSFSale', 'Adjust', 'VoidReload', 'VoidIssue') THEN -amount ELSE amount END AS signed
    FROM cur
), mv AS (SELECT *, CASE WHEN opening IS NULL THEN signed ELSE balance - opening END AS movement FROM tx), usable AS (
    SELECT DISTINCT * FROM check_changes
    WHERE NOT coalesce(truncated, false) AND last_change_type <> 'd'
), checks AS (
    SELECT * FROM (
        SELECT *, id AS check_id,
               row_number() OVER (PARTITION BY id ORDER BY last_commit_timestamp DESC, sequence_number DESC, src_version DESC, filename DESC) AS newest,
               max(try_cast(json_extract_string(info, '$.fiscalDate') AS DATE)) OVER (PARTITION BY id) AS fiscal_date
        FROM usable) WHERE newest = 1
), closed AS (
    SELECT * FROM checks WHERE status = 'Closed' AND NOT coalesce(is_training, false)
)
SELECT m.id AS transaction_id, k.check_id, k.location_id, k.fiscal_date, m.command,
       CASE WHEN m.command IN ('Reload', 'VoidReload') THEN m.movement ELSE 0 END AS reload,
       CASE WHEN m.command IN ('Adjust', 'NoNSFSale', 'VoidSale') THEN -m.movement ELSE 0 END AS redemption
FROM mv m JOIN closed k ON k.check_id = try_cast(m.pos_check_id AS BIGINT)
