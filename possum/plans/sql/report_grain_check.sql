-- Keys of the product-mix report that occur more than once (none when the report is correct).
WITH base AS (
    -- non-training check) with current menu names, item discount, non-gratuity
    -- fee shares and tax basis.
    WITH usable AS (
        SELECT DISTINCT * FROM check_changes
        WHERE NOT coalesce(truncated, false) AND last_change_type <> 'd'
    ), checks AS (
        SELECT * FROM (
            SELECT id AS check_id, location_id, status, is_training,
                   row_number() OVER (PARTITION BY id ORDER BY last_commit_timestamp DESC, sequence_number DESC,
                                                              src_version DESC, filename DESC) AS newest,
                   max(try_cast(json_extract_string(info, '$.fiscalDate') AS DATE)) OVER (PARTITION BY id) AS fiscal_date
            FROM usable) WHERE newest = 1
    ), item_rows AS (
        SELECT u.id AS check_id, u.last_commit_timestamp, u.sequence_number, u.src_version, u.filename,
               e.value AS it, try_cast(json_extract_string(e.value, '$.id') AS BIGINT) AS item_id
        FROM usable u, json_each(CASE WHEN json_valid(u.items) THEN u.items END) e
    ), items AS (
        SELECT * FROM (
            SELECT *, row_number() OVER (PARTITION BY check_id, item_id
                                         ORDER BY last_commit_timestamp DESC, sequence_number DESC,
                                                  src_version DESC, filename DESC) AS newest
            FROM item_rows) WHERE newest = 1
    ), sold AS (
        SELECT i.check_id, i.item_id, c.location_id, c.fiscal_date,
               try_cast(json_extract_string(it, '$.menuItem.menuItemId') AS BIGINT) AS menu_item_id,
               try_cast(json_extract_string(it, '$.quantity') AS DECIMAL(18,4)) AS quantity,
               try_cast(json_extract_string(it, '$.gross') AS DECIMAL(18,2)) AS gross,
               try_cast(json_extract_string(it, '$.discount') AS DECIMAL(18,2)) AS item_discount,
               try_cast(json_extract_string(it, '$.appliedAmount') AS DECIMAL(18,2)) AS applied_amount
        FROM items i JOIN checks c USING (check_id)
        WHERE json_extract_string(it, '$.status') IN ('Added', 'Sent')
          AND c.status = 'Closed' AND NOT coalesce(c.is_training, false)
    ), menu AS (
        SELECT id AS menu_item_id, trim(name) AS name, trim(report_category_name) AS report_category,
               trim(cogs_category_name) AS cogs_category
        FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_commit_timestamp DESC, sequence_number DESC,
                                                                 src_version DESC, filename DESC) AS newest
              FROM menu_item_changes WHERE NOT coalesce(truncated, false)) WHERE newest = 1
    ), taxes AS (
        SELECT * FROM (
            SELECT u.id AS check_id, try_cast(json_extract_string(i.value, '$.id') AS BIGINT) AS item_id,
                   t.key AS tax_index,
                   try_cast(json_extract_string(t.value, '$.tax') AS DECIMAL(18,2)) AS tax,
                   try_cast(json_extract_string(t.value, '$.percent') AS DECIMAL(18,4)) AS percent,
                   row_number() OVER (PARTITION BY u.id, try_cast(json_extract_string(i.value, '$.id') AS BIGINT), t.key
                                      ORDER BY u.last_commit_timestamp DESC, u.sequence_number DESC,
                                               u.src_version DESC, u.filename DESC) AS newest
            FROM usable u, json_each(CASE WHEN json_valid(u.items) THEN u.items END) i,
                 json_each(json_extract(i.value, '$.taxes')) t) WHERE newest = 1
    ), basis AS (
        SELECT s.check_id, s.item_id,
               max(CASE WHEN abs(t.tax - s.gross * t.percent / 100) < 0.009 THEN s.gross ELSE s.applied_amount END) AS tax_basis
        FROM sold s JOIN taxes t USING (check_id, item_id) GROUP BY ALL
    ), surcharges AS (
        SELECT * FROM (
            SELECT u.id AS check_id, u.sequence_number,
                   try_cast(json_extract_string(x.value, '$.id') AS BIGINT) AS line_id,
                   coalesce(try_cast(lower(json_extract_string(x.value, '$.isGratuity')) AS BOOLEAN), false) AS is_gratuity,
                   try_cast(json_extract_string(x.value, '$.appliedValue') AS DECIMAL(18,2)) AS amount,
                   row_number() OVER (PARTITION BY u.id, try_cast(json_extract_string(x.value, '$.id') AS BIGINT)
                                      ORDER BY u.last_commit_timestamp DESC, u.sequence_number DESC,
                                               u.src_version DESC, u.filename DESC) AS newest
            FROM usable u, json_each(json_extract(u.info, '$.surcharges')) x WHERE json_valid(u.info))
        WHERE newest = 1
    ), version_items AS (
        SELECT DISTINCT u.id AS check_id, u.sequence_number,
               try_cast(json_extract_string(e.value, '$.id') AS BIGINT) AS item_id,
               try_cast(json_extract_string(e.value, '$.quantity') AS DECIMAL(18,4)) AS quantity
        FROM usable u, json_each(CASE WHEN json_valid(u.items) THEN u.items END) e
        WHERE json_extract_string(e.value, '$.status') IN ('Added', 'Sent')
    ), shares AS (
        SELECT s.check_id, s.line_id, v.item_id, v.quantity, CAST(round(s.amount * 100) AS BIGINT) AS cents,
               CAST(sum(v.quantity) OVER w AS BIGINT) AS q, min(v.item_id) OVER w AS first_item
        FROM surcharges s JOIN version_items v USING (check_id, sequence_number)
        WHERE NOT s.is_gratuity
        WINDOW w AS (PARTITION BY s.check_id, s.line_id)
    ), fees AS (
        SELECT check_id, item_id,
               sum((sign(cents) * ((2 * abs(cents) + q) // (2 * q))) * CAST(quantity AS BIGINT)
                   + CASE WHEN item_id = first_item THEN cents - sign(cents) * ((2 * abs(cents) + q) // (2 * q)) * q ELSE 0 END) / 100.0 AS fees
        FROM shares WHERE q > 0 GROUP BY ALL
    )
    SELECT s.check_id, s.item_id, s.location_id, s.fiscal_date, s.menu_item_id,
           coalesce(m.name, 'None') AS menu_item_name, coalesce(m.report_category, 'None') AS report_category,
           coalesce(m.cogs_category, 'None') AS cogs_category, s.quantity, s.gross, s.item_discount,
           s.gross - s.item_discount AS net, CAST(coalesce(f.fees, 0) AS DECIMAL(18,2)) AS fees, b.tax_basis
    FROM sold s
    LEFT JOIN menu m USING (menu_item_id)
    LEFT JOIN fees f USING (check_id, item_id)
    LEFT JOIN basis b USING (check_id, item_id)
)
SELECT check_id, item_id, count(*) AS occurrences
FROM base GROUP BY check_id, item_id HAVING count(*) > 1
