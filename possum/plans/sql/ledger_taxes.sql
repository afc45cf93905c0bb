-- Accounting-ledger taxes: positive item and fee taxes of the tax report with their rate id.
WITH base AS (
    -- positive fee taxes of closed checks.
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
    ), items AS (
        SELECT * FROM (
            SELECT u.id AS check_id, try_cast(json_extract_string(e.value, '$.id') AS BIGINT) AS item_id, e.value AS it,
                   u.sequence_number,
                   row_number() OVER (PARTITION BY u.id, try_cast(json_extract_string(e.value, '$.id') AS BIGINT) ORDER BY u.last_commit_timestamp DESC, u.sequence_number DESC, u.src_version DESC, u.filename DESC) AS n
            FROM usable u, json_each(CASE WHEN json_valid(u.items) THEN u.items END) e) WHERE n = 1
    ), sold AS (
        SELECT i.*, k.location_id, k.fiscal_date, k.balance FROM items i JOIN closed k USING (check_id)
        WHERE json_extract_string(i.it, '$.status') IN ('Added', 'Sent')
    ), taxes AS (
        SELECT * FROM (
            SELECT u.id AS check_id, try_cast(json_extract_string(i.value, '$.id') AS BIGINT) AS item_id, CAST(t.key AS INTEGER) AS tax_index, t.value AS t,
                   row_number() OVER (PARTITION BY u.id, try_cast(json_extract_string(i.value, '$.id') AS BIGINT), t.key ORDER BY u.last_commit_timestamp DESC, u.sequence_number DESC, u.src_version DESC, u.filename DESC) AS n
            FROM usable u, json_each(CASE WHEN json_valid(u.items) THEN u.items END) i, json_each(json_extract(i.value, '$.taxes')) t) WHERE n = 1
    ), feetax AS (
        SELECT * FROM (
            SELECT u.id AS check_id, try_cast(json_extract_string(x.value, '$.id') AS BIGINT) AS surcharge_line_id, CAST(t.key AS INTEGER) AS tax_index, t.value AS t,
                   row_number() OVER (PARTITION BY u.id, try_cast(json_extract_string(x.value, '$.id') AS BIGINT), t.key ORDER BY u.last_commit_timestamp DESC, u.sequence_number DESC, u.src_version DESC, u.filename DESC) AS n
            FROM usable u, json_each(json_extract(u.info, '$.surcharges')) x, json_each(json_extract(x.value, '$.taxes')) t WHERE json_valid(u.info)) WHERE n = 1
    ), basis AS (
        SELECT s.check_id, s.item_id,
               max(CASE WHEN abs(try_cast(json_extract_string(t.t, '$.tax') AS DECIMAL(18,2)) - try_cast(json_extract_string(s.it, '$.gross') AS DECIMAL(18,2)) * try_cast(json_extract_string(t.t, '$.percent') AS DECIMAL(18,4)) / 100) < 0.009
                        THEN try_cast(json_extract_string(s.it, '$.gross') AS DECIMAL(18,2)) ELSE try_cast(json_extract_string(s.it, '$.appliedAmount') AS DECIMAL(18,2)) END) AS tax_basis
        FROM sold s JOIN taxes t USING (check_id, item_id) GROUP BY ALL
    ), taxrows AS (
        SELECT 'item' AS source, t.check_id, t.item_id AS line_id, t.tax_index, s.location_id, s.fiscal_date,
               try_cast(json_extract_string(t.t, '$.taxRateId') AS BIGINT) AS tax_rate_id, json_extract_string(t.t, '$.taxRateName') AS tax_rate_name,
               try_cast(json_extract_string(t.t, '$.percent') AS DECIMAL(18,4)) AS percent,
               try_cast(lower(json_extract_string(t.t, '$.isTaxIncluded')) AS BOOLEAN) AS is_included,
               try_cast(json_extract_string(t.t, '$.tax') AS DECIMAL(18,2)) AS tax,
               CASE WHEN t.tax_index = 0 THEN try_cast(json_extract_string(s.it, '$.gross') AS DECIMAL(18,2)) ELSE 0 END AS gross,
               CASE WHEN t.tax_index = 0 THEN try_cast(json_extract_string(s.it, '$.appliedAmount') AS DECIMAL(18,2)) ELSE 0 END AS applied_amount,
               b.tax_basis, try_cast(json_extract_string(s.balance, '$.unpaid') AS DECIMAL(18,2)) AS unpaid
        FROM taxes t JOIN sold s USING (check_id, item_id) LEFT JOIN basis b USING (check_id, item_id)
        UNION ALL
        SELECT 'fee', f.check_id, f.surcharge_line_id, f.tax_index, k.location_id, k.fiscal_date,
               try_cast(json_extract_string(f.t, '$.taxRateId') AS BIGINT), json_extract_string(f.t, '$.taxRateName'),
               try_cast(json_extract_string(f.t, '$.percent') AS DECIMAL(18,4)),
               try_cast(lower(json_extract_string(f.t, '$.isTaxIncluded')) AS BOOLEAN),
               coalesce(try_cast(json_extract_string(f.t, '$.tax') AS DECIMAL(18,2)), 0), 0, 0, try_cast(json_extract_string(f.t, '$.basis') AS DECIMAL(18,2)), try_cast(json_extract_string(k.balance, '$.unpaid') AS DECIMAL(18,2))
        FROM feetax f JOIN closed k USING (check_id) WHERE coalesce(try_cast(json_extract_string(f.t, '$.tax') AS DECIMAL(18,2)), 0) > 0
    )
    SELECT source, check_id, line_id, tax_index, location_id, fiscal_date, tax_rate_id, tax_rate_name, percent,
           is_included, tax, gross, applied_amount, tax_basis
    FROM taxrows
)
SELECT source, check_id, line_id, tax_index, location_id, fiscal_date, tax_rate_id, is_included, tax
FROM base WHERE tax > 0
