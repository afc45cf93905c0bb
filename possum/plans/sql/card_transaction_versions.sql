-- Current card transactions with the nested processor response decoded.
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
