-- Each current refund spread over the sold items of its own check row, in cents.
WITH usable AS (
    SELECT DISTINCT * FROM check_changes
    WHERE NOT coalesce(truncated, false) AND last_change_type <> 'd'
), refunds AS (
    SELECT * FROM (
        SELECT u.id AS check_id, try_cast(json_extract_string(p.value, '$.id') AS BIGINT) AS payment_id, CAST(r.key AS INTEGER) AS refund_index, r.value AS r, u.sequence_number, u.src_version, u.filename,
               row_number() OVER (PARTITION BY try_cast(json_extract_string(p.value, '$.id') AS BIGINT), r.key ORDER BY u.last_commit_timestamp DESC, u.sequence_number DESC, u.src_version DESC, u.filename DESC) AS n
        FROM usable u, json_each(CASE WHEN json_valid(u.payments) THEN u.payments END) p, json_each(json_extract(p.value, '$.refunds')) r) WHERE n = 1
), vitems AS (
    SELECT DISTINCT u.id AS check_id, u.sequence_number, u.src_version, u.filename,
           try_cast(json_extract_string(e.value, '$.id') AS BIGINT) AS item_id,
           try_cast(json_extract_string(e.value, '$.quantity') AS DECIMAL(18,4)) AS quantity
    FROM usable u, json_each(CASE WHEN json_valid(u.items) THEN u.items END) e
    WHERE json_extract_string(e.value, '$.status') IN ('Added', 'Sent')
),
joined AS (
    SELECT r.payment_id, r.refund_index, v.item_id, r.check_id, v.quantity,
           CAST(round(try_cast(json_extract_string(r.r, '$.refundAmount') AS DECIMAL(18,2)) * 100) AS BIGINT) AS cents,
           CAST(sum(v.quantity) OVER w AS BIGINT) AS q, min(v.item_id) OVER w AS first_item
    FROM refunds r JOIN vitems v ON v.check_id = r.check_id AND v.sequence_number = r.sequence_number
                                AND v.src_version = r.src_version AND v.filename = r.filename
    WINDOW w AS (PARTITION BY r.payment_id, r.refund_index)
), units AS (
    SELECT *, sign(cents) * ((2 * abs(cents) + q) // (2 * q)) AS unit_cents FROM joined WHERE q > 0
)
SELECT payment_id, refund_index, item_id, check_id, quantity, CAST((unit_cents * CAST(quantity AS BIGINT) + CASE WHEN item_id = first_item THEN cents - unit_cents * q ELSE 0 END) / 100.0 AS DECIMAL(18,2)) AS allocated FROM units
