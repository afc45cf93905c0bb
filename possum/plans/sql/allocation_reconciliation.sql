-- Allocated totals against source totals per allocation and the check's location;
-- correct allocations give a zero difference everywhere.
WITH a0 AS (
    -- of its own check version, in whole cents: unit = round half up of
    -- amount / total quantity, remainder to the smallest item id.
    WITH usable AS (
        SELECT DISTINCT * FROM check_changes
        WHERE NOT coalesce(truncated, false) AND last_change_type <> 'd'
    ), listed AS (
        SELECT u.id AS check_id, u.last_commit_timestamp, u.sequence_number, u.src_version, u.filename,
               try_cast(json_extract_string(e.value, '$.id') AS BIGINT) AS discount_id,
               try_cast(json_extract_string(e.value, '$.appliedValue') AS DECIMAL(18,2)) AS amount
        FROM usable u, json_each(json_extract(u.info, '$.discounts')) e
        WHERE json_valid(u.info)
          AND try_cast(json_extract_string(u.balance, '$.discount') AS DECIMAL(18,2)) > 0
    ), parents AS (
        SELECT * FROM (
            SELECT *, row_number() OVER (PARTITION BY check_id, discount_id
                                         ORDER BY last_commit_timestamp DESC, sequence_number DESC,
                                                  src_version DESC, filename DESC) AS newest
            FROM listed) WHERE newest = 1
    ), items AS (
        SELECT DISTINCT u.id AS check_id, u.sequence_number,
               try_cast(json_extract_string(e.value, '$.id') AS BIGINT) AS item_id,
               try_cast(json_extract_string(e.value, '$.quantity') AS DECIMAL(18,4)) AS quantity
        FROM usable u, json_each(CASE WHEN json_valid(u.items) THEN u.items END) e
        WHERE json_extract_string(e.value, '$.status') IN ('Added', 'Sent', 'IndefiniteHold')
    ), joined AS (
        SELECT p.check_id, p.discount_id, i.item_id, i.quantity,
               CAST(round(p.amount * 100) AS BIGINT) AS cents,
               CAST(sum(i.quantity) OVER w AS BIGINT) AS q,
               min(i.item_id) OVER w AS first_item
        FROM parents p JOIN items i ON p.check_id = i.check_id AND p.sequence_number = i.sequence_number
        WINDOW w AS (PARTITION BY p.check_id, p.discount_id)
    ), units AS (
        SELECT *, sign(cents) * ((2 * abs(cents) + q) // (2 * q)) AS unit_cents FROM joined WHERE q > 0
    )
    SELECT check_id, discount_id, cents AS source_cents,
           CAST((unit_cents * CAST(quantity AS BIGINT)
                 + CASE WHEN item_id = first_item THEN cents - unit_cents * q ELSE 0 END) / 100.0 AS DECIMAL(18,2)) AS allocated
    FROM units
),
a1 AS (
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
    SELECT check_id, payment_id, refund_index, cents AS source_cents,
           CAST((unit_cents * CAST(quantity AS BIGINT) + CASE WHEN item_id = first_item THEN cents - unit_cents * q ELSE 0 END) / 100.0 AS DECIMAL(18,2)) AS allocated
    FROM units
),
a2 AS (
    WITH usable AS (
        SELECT DISTINCT * FROM check_changes
        WHERE NOT coalesce(truncated, false) AND last_change_type <> 'd'
    ), surch AS (
        SELECT * FROM (
            SELECT u.id AS check_id, try_cast(json_extract_string(x.value, '$.id') AS BIGINT) AS surcharge_line_id, x.value AS s, u.sequence_number,
                   row_number() OVER (PARTITION BY u.id, try_cast(json_extract_string(x.value, '$.id') AS BIGINT) ORDER BY u.last_commit_timestamp DESC, u.sequence_number DESC, u.src_version DESC, u.filename DESC) AS n
            FROM usable u, json_each(json_extract(u.info, '$.surcharges')) x WHERE json_valid(u.info)) WHERE n = 1
    ), vitems AS (
        SELECT DISTINCT u.id AS check_id, u.sequence_number,
               try_cast(json_extract_string(e.value, '$.id') AS BIGINT) AS item_id,
               try_cast(json_extract_string(e.value, '$.quantity') AS DECIMAL(18,4)) AS quantity
        FROM usable u, json_each(CASE WHEN json_valid(u.items) THEN u.items END) e
        WHERE json_extract_string(e.value, '$.status') IN ('Added', 'Sent')
    ),
    joined AS (
        SELECT s.check_id, s.surcharge_line_id, v.item_id, v.quantity,
               coalesce(try_cast(lower(json_extract_string(s.s, '$.isGratuity')) AS BOOLEAN), NULL) AS is_gratuity,
               CAST(round(try_cast(json_extract_string(s.s, '$.appliedValue') AS DECIMAL(18,2)) * 100) AS BIGINT) AS cents,
               CAST(sum(v.quantity) OVER w AS BIGINT) AS q, min(v.item_id) OVER w AS first_item
        FROM surch s JOIN vitems v ON v.check_id = s.check_id AND v.sequence_number = s.sequence_number
        WINDOW w AS (PARTITION BY s.check_id, s.surcharge_line_id)
    ), units AS (
        SELECT *, sign(cents) * ((2 * abs(cents) + q) // (2 * q)) AS unit_cents FROM joined WHERE q > 0
    )
    SELECT check_id, surcharge_line_id, cents AS source_cents,
           CAST((unit_cents * CAST(quantity AS BIGINT) + CASE WHEN item_id = first_item THEN cents - unit_cents * q ELSE 0 END) / 100.0 AS DECIMAL(18,2)) AS allocated
    FROM units
),
usable_checks AS (
    SELECT DISTINCT * FROM check_changes
    WHERE NOT coalesce(truncated, false) AND last_change_type <> 'd'
), cur AS (
    SELECT id AS check_id, location_id FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_commit_timestamp DESC, sequence_number DESC,
                                                         src_version DESC, filename DESC) AS newest
        FROM usable_checks) WHERE newest = 1
), per_parent AS (
    SELECT 'check_discount_allocation' AS allocation, any_value(check_id) AS check_id, any_value(source_cents) AS source_cents,
           sum(allocated) AS allocated
    FROM a0 GROUP BY check_id, discount_id
    UNION ALL
    SELECT 'refund_allocation' AS allocation, any_value(check_id) AS check_id, any_value(source_cents) AS source_cents,
           sum(allocated) AS allocated
    FROM a1 GROUP BY payment_id, refund_index
    UNION ALL
    SELECT 'surcharge_allocation' AS allocation, any_value(check_id) AS check_id, any_value(source_cents) AS source_cents,
           sum(allocated) AS allocated
    FROM a2 GROUP BY check_id, surcharge_line_id
)
SELECT p.allocation, c.location_id, CAST(sum(p.allocated) AS DECIMAL(18,2)) AS allocated_total,
       CAST(sum(p.source_cents) / 100.0 AS DECIMAL(18,2)) AS source_total,
       CAST(sum(p.allocated) - sum(p.source_cents) / 100.0 AS DECIMAL(18,2)) AS difference
FROM per_parent p JOIN cur c USING (check_id)
GROUP BY ALL
