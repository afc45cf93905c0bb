-- Current pay-ins and pay-outs with amount in units and cleaned notes.
SELECT id, shift_id, location_id, payment_method_id, pay_in_out_reason_id AS reason_id, reason_name,
       reason_type, status, is_void, nullif(trim(notes), '') AS notes,
       CAST(amount / 1000000 AS DECIMAL(18,6)) AS amount, created_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_commit_timestamp DESC, sequence_number DESC,
                                                        src_version DESC, filename DESC) AS newest
    FROM (SELECT DISTINCT * FROM payinout_changes WHERE NOT coalesce(truncated, false)))
WHERE newest = 1
