-- Refund totals per location; tips and check amounts once per payment.
WITH usable AS (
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
), pays AS (
    SELECT * FROM (
        SELECT u.id AS check_id, try_cast(json_extract_string(p.value, '$.id') AS BIGINT) AS payment_id, p.value AS c,
               row_number() OVER (PARTITION BY u.id, try_cast(json_extract_string(p.value, '$.id') AS BIGINT) ORDER BY u.last_commit_timestamp DESC, u.sequence_number DESC, u.src_version DESC, u.filename DESC) AS n
        FROM usable u, json_each(CASE WHEN json_valid(u.payments) THEN u.payments END) p) WHERE n = 1
), refunds AS (
    SELECT * FROM (
        SELECT u.id AS check_id, try_cast(json_extract_string(p.value, '$.id') AS BIGINT) AS payment_id, CAST(r.key AS INTEGER) AS refund_index, r.value AS r, u.sequence_number, u.src_version, u.filename,
               row_number() OVER (PARTITION BY try_cast(json_extract_string(p.value, '$.id') AS BIGINT), r.key ORDER BY u.last_commit_timestamp DESC, u.sequence_number DESC, u.src_version DESC, u.filename DESC) AS n
        FROM usable u, json_each(CASE WHEN json_valid(u.payments) THEN u.payments END) p, json_each(json_extract(p.value, '$.refunds')) r) WHERE n = 1
),
d AS (
    SELECT k.location_id, r.check_id, r.payment_id, try_cast(json_extract_string(p.c, '$.tip') AS DECIMAL(18,2)) AS tip, try_cast(json_extract_string(p.c, '$.total') AS DECIMAL(18,2)) AS payment_amount,
           try_cast(json_extract_string(r.r, '$.refundAmount') AS DECIMAL(18,2)) AS refund_amount
    FROM refunds r JOIN pays p ON p.check_id = r.check_id AND p.payment_id = r.payment_id
    JOIN closed k ON k.check_id = r.check_id WHERE json_extract_string(p.c, '$.paymentStatus') = 'Success'
), per_payment AS (
    SELECT location_id, check_id, payment_id, any_value(tip) AS tip, any_value(payment_amount) AS payment_amount,
           count(*) AS refunds, sum(refund_amount) AS refund_amount
    FROM d GROUP BY ALL
)
SELECT location_id, count(DISTINCT check_id) AS checks, sum(refunds) AS refunds, coalesce(sum(tip), 0) AS tip,
       coalesce(sum(payment_amount), 0) AS check_amount, coalesce(sum(refund_amount), 0) AS refund_amount
FROM per_payment GROUP BY location_id
