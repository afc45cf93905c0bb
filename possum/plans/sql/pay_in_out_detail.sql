-- Successful, unvoided pay-ins/outs with their current shift's fiscal day.
WITH p AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_commit_timestamp DESC, sequence_number DESC, src_version DESC, filename DESC) AS n
                   FROM payinout_changes WHERE NOT coalesce(truncated, false)) WHERE n = 1
),
s AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_commit_timestamp DESC, sequence_number DESC, src_version DESC, filename DESC) AS n
                   FROM (SELECT * FROM shift_changes WHERE last_change_type <> 'd') WHERE NOT coalesce(truncated, false)) WHERE n = 1
)
SELECT p.id, p.location_id, DATE '1970-01-01' + s.fiscal_date AS fiscal_date, p.shift_id,
       coalesce(s.employee_id, -1) AS employee_id, p.pay_in_out_reason_id AS reason_id, p.reason_name, p.reason_type,
       p.payment_method_id, CAST(p.amount / 1000000 AS DECIMAL(18,6)) AS amount, CAST(0 AS DECIMAL(18,6)) AS void_amount,
       nullif(trim(p.notes), '') AS notes
FROM p JOIN s ON s.id = p.shift_id
WHERE p.status = 'Success' AND NOT p.is_void
