-- Signed pay-in/out totals per location and type, cash against non-cash.
WITH p AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_commit_timestamp DESC, sequence_number DESC, src_version DESC, filename DESC) AS n
                   FROM payinout_changes WHERE NOT coalesce(truncated, false)) WHERE n = 1
),
s AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_commit_timestamp DESC, sequence_number DESC, src_version DESC, filename DESC) AS n
                   FROM (SELECT * FROM shift_changes WHERE last_change_type <> 'd') WHERE NOT coalesce(truncated, false)) WHERE n = 1
)
SELECT p.location_id, p.reason_type, coalesce(p.payment_method_id = 61, false) AS is_cash, count(*) AS rows,
       CAST(sum(CASE WHEN p.reason_type = 'PayOut' THEN -p.amount ELSE p.amount END) / 1000000 AS DECIMAL(18,6)) AS total
FROM p JOIN s ON s.id = p.shift_id
WHERE p.status = 'Success' AND NOT p.is_void GROUP BY ALL
