-- Card payments less refunds against the processor's charges less voids and refunds, per check, where they differ.
WITH payments AS (
    WITH usable AS (
        SELECT DISTINCT * FROM check_changes
        WHERE NOT coalesce(truncated, false) AND last_change_type <> 'd'
    ), fiscal AS (
        SELECT id AS check_id, max(try_cast(json_extract_string(info, '$.fiscalDate') AS DATE)) AS check_fiscal_date
        FROM usable GROUP BY id
    ), listed AS (
        SELECT u.id AS check_id, u.last_commit_timestamp, u.sequence_number, u.src_version, u.filename, try_cast(json_extract_string(p.value, '$.id') AS BIGINT) AS payment_id, p.value AS c,
               try_cast(json_extract_string(u.info, '$.fiscalDate') AS DATE) AS version_fiscal_date
        FROM usable u, json_each(CASE WHEN json_valid(u.payments) THEN u.payments END) p
    ), ranked AS (
        SELECT *, row_number() OVER (PARTITION BY check_id, payment_id ORDER BY last_commit_timestamp DESC, sequence_number DESC, src_version DESC, filename DESC) AS newest FROM listed
    )
    SELECT check_id, payment_id, try_cast(json_extract_string(c, '$.paymentMethodId') AS BIGINT) AS payment_method_id, json_extract_string(c, '$.paymentType') AS payment_type, json_extract_string(c, '$.paymentStatus') AS payment_status, try_cast(json_extract_string(c, '$.tip') AS DECIMAL(18,2)) AS tip, try_cast(json_extract_string(c, '$.amountAppliedToCheck') AS DECIMAL(18,2)) AS amount_applied, try_cast(json_extract_string(c, '$.change') AS DECIMAL(18,2)) AS change, try_cast(json_extract_string(c, '$.total') AS DECIMAL(18,2)) AS total, coalesce(array_to_string(list_transform(string_split(lower(nullif(trim(json_extract_string(c, '$.ccData.cardBrand')), '')), ' '), lambda w: upper(substr(w, 1, 1)) || substr(w, 2)), ' '), 'None') AS card_brand, try_cast(json_extract_string(c, '$.ccData.transactionID') AS BIGINT) AS transaction_id, json_extract_string(c, '$.ccData.batchNumber') AS batch_number, version_fiscal_date AS fiscal_date
    FROM ranked
    WHERE newest = 1
), refunds AS (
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
), transactions AS (
    WITH usable AS (
        SELECT DISTINCT * FROM card_txn_changes
        WHERE NOT coalesce(truncated, false) AND last_change_type <> 'd'
    ), cur AS (
        SELECT * FROM (
            SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_commit_timestamp DESC, sequence_number DESC,
                                                                src_version DESC, filename DESC) AS newest
            FROM usable) WHERE newest = 1
    ), body AS (
        SELECT *, CASE WHEN json_valid(payment_provider_response_body)
                       THEN json_extract_string(payment_provider_response_body, '$.body') END AS inner_text
        FROM cur
    ), decoded AS (
        SELECT *, CASE WHEN json_valid(inner_text) THEN json_extract_string(inner_text, '$.ResponseCode') END AS response_code,
                  CASE WHEN json_valid(inner_text) THEN json_extract_string(inner_text, '$.EntryMode') END AS entry_mode
        FROM body
    )
    SELECT id AS transaction_id, coalesce(check_id, -1) AS check_id, location_id, payment_method_id, command,
           status, card_type, CAST(total / 1000000 AS DECIMAL(18,6)) AS total,
           CAST(tip / 1000000 AS DECIMAL(18,6)) AS tip,
           try_strptime('20' || substr(batch_number, 1, 6), '%Y%m%d')::DATE AS fiscal_date,
           response_code, entry_mode, coalesce(entry_mode <> 'ManualPhone', true) AS card_present
    FROM decoded
), located AS (
    SELECT id AS check_id, location_id FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_commit_timestamp DESC, sequence_number DESC, src_version DESC, filename DESC) AS newest
    FROM check_changes WHERE NOT coalesce(truncated, false) AND last_change_type <> 'd') WHERE newest = 1
), pos AS (
    SELECT location_id, check_id, sum(coalesce(total, 0) - coalesce((
               SELECT sum(refund_amount) FROM refunds r WHERE r.check_id = p.check_id AND r.payment_id = p.payment_id), 0)) AS amount
    FROM payments p JOIN located USING (check_id)
    WHERE payment_type IN ('CC', 'EPX') AND payment_status = 'Success' GROUP BY ALL
), processor AS (
    SELECT location_id, check_id, sum(CASE WHEN command IN ('Void', 'Refund') THEN -total ELSE total END) AS amount
    FROM transactions
    WHERE status = 'Success' AND command IN ('Capture', 'GoodFaith', 'StoreAndForward', 'Void', 'Refund') GROUP BY ALL
)
SELECT location_id, check_id, coalesce(pos.amount, 0) AS pos_amount, coalesce(processor.amount, 0) AS processor_amount,
       coalesce(processor.amount, 0) - coalesce(pos.amount, 0) AS difference,
       CASE WHEN processor.amount IS NULL THEN 'pos_only' WHEN pos.amount IS NULL THEN 'processor_only' ELSE 'amount' END AS state
FROM pos FULL JOIN processor USING (location_id, check_id)
WHERE coalesce(processor.amount, 0) <> coalesce(pos.amount, 0)
