-- Current refund per (payment, array position); the key has no check id.
WITH usable AS (
    SELECT DISTINCT * FROM check_changes
    WHERE NOT coalesce(truncated, false) AND last_change_type <> 'd'
), fiscal AS (
    SELECT id AS check_id, max(try_cast(json_extract_string(info, '$.fiscalDate') AS DATE)) AS check_fiscal_date
    FROM usable GROUP BY id
), listed AS (
    SELECT u.id AS check_id, u.last_commit_timestamp, u.sequence_number, u.src_version, u.filename, try_cast(json_extract_string(p.value, '$.id') AS BIGINT) AS payment_id,
           CAST(r.key AS INTEGER) AS refund_index, r.value AS c
    FROM usable u, json_each(CASE WHEN json_valid(u.payments) THEN u.payments END) p,
         json_each(json_extract(p.value, '$.refunds')) r
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY payment_id, refund_index ORDER BY last_commit_timestamp DESC, sequence_number DESC, src_version DESC, filename DESC) AS newest FROM listed
)
SELECT payment_id, refund_index, check_id, try_cast(json_extract_string(c, '$.ccTransactionId') AS BIGINT) AS cc_transaction_id, try_cast(json_extract_string(c, '$.refundAmount') AS DECIMAL(18,2)) AS refund_amount, try_cast(json_extract_string(c, '$.refundedAt') AS TIMESTAMPTZ) AS refunded_at, split_part(json_extract_string(c, '$.sessionMoniker'), '@', 1) AS refunded_by
FROM ranked
WHERE newest = 1
