-- Tax rates used on current checks, each with the name and percent of its most recent occurrence
-- (by the check's updated_at, then check id), plus the unknown member.
WITH item_taxes AS (
    WITH usable AS (
        SELECT DISTINCT * FROM check_changes
        WHERE NOT coalesce(truncated, false) AND last_change_type <> 'd'
    ), fiscal AS (
        SELECT id AS check_id, max(try_cast(json_extract_string(info, '$.fiscalDate') AS DATE)) AS check_fiscal_date
        FROM usable GROUP BY id
    ), listed AS (
        SELECT u.id AS check_id, u.last_commit_timestamp, u.sequence_number, u.src_version, u.filename, try_cast(json_extract_string(i.value, '$.id') AS BIGINT) AS item_id,
               CAST(t.key AS INTEGER) AS tax_index, t.value AS c
        FROM usable u, json_each(CASE WHEN json_valid(u.items) THEN u.items END) i, json_each(json_extract(i.value, '$.taxes')) t
    ), ranked AS (
        SELECT *, row_number() OVER (PARTITION BY check_id, item_id, tax_index ORDER BY last_commit_timestamp DESC, sequence_number DESC, src_version DESC, filename DESC) AS newest FROM listed
    )
    SELECT check_id, item_id, tax_index, try_cast(json_extract_string(c, '$.taxRateId') AS BIGINT) AS tax_rate_id, json_extract_string(c, '$.taxRateName') AS tax_rate_name, try_cast(json_extract_string(c, '$.percent') AS DECIMAL(18,4)) AS percent, try_cast(json_extract_string(c, '$.taxBasis') AS DECIMAL(18,2)) AS tax_basis, try_cast(json_extract_string(c, '$.tax') AS DECIMAL(18,2)) AS tax, try_cast(lower(trim(json_extract_string(c, '$.isTaxIncluded'))) AS BOOLEAN) AS is_included, check_fiscal_date AS fiscal_date
    FROM ranked LEFT JOIN fiscal USING (check_id)
    WHERE newest = 1
), fee_taxes AS (
    WITH usable AS (
        SELECT DISTINCT * FROM check_changes
        WHERE NOT coalesce(truncated, false) AND last_change_type <> 'd'
    ), fiscal AS (
        SELECT id AS check_id, max(try_cast(json_extract_string(info, '$.fiscalDate') AS DATE)) AS check_fiscal_date
        FROM usable GROUP BY id
    ), listed AS (
        SELECT u.id AS check_id, u.last_commit_timestamp, u.sequence_number, u.src_version, u.filename, try_cast(json_extract_string(x.value, '$.id') AS BIGINT) AS surcharge_line_id,
               CAST(t.key AS INTEGER) AS tax_index, t.value AS c
        FROM usable u, json_each(json_extract(u.info, '$.surcharges')) x, json_each(json_extract(x.value, '$.taxes')) t
        WHERE json_valid(u.info)
    ), ranked AS (
        SELECT *, row_number() OVER (PARTITION BY check_id, surcharge_line_id, tax_index ORDER BY last_commit_timestamp DESC, sequence_number DESC, src_version DESC, filename DESC) AS newest FROM listed
    )
    SELECT check_id, surcharge_line_id, tax_index, try_cast(json_extract_string(c, '$.taxRateId') AS BIGINT) AS tax_rate_id, json_extract_string(c, '$.taxRateName') AS tax_rate_name, try_cast(lower(trim(json_extract_string(c, '$.isTaxIncluded'))) AS BOOLEAN) AS is_included, try_cast(json_extract_string(c, '$.percent') AS DECIMAL(18,4)) AS percent, try_cast(json_extract_string(c, '$.basis') AS DECIMAL(18,2)) AS basis, coalesce(try_cast(json_extract_string(c, '$.tax') AS DECIMAL(18,2)), 0) AS tax
    FROM ranked
    WHERE newest = 1
), usable_checks AS (
    SELECT DISTINCT * FROM check_changes
    WHERE NOT coalesce(truncated, false) AND last_change_type <> 'd'
), cur_check AS (
    SELECT id AS check_id, updated_at FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_commit_timestamp DESC, sequence_number DESC,
                                                         src_version DESC, filename DESC) AS n
        FROM usable_checks) WHERE n = 1
), taxes AS (
    SELECT tax_rate_id, tax_rate_name, percent, check_id FROM item_taxes
    UNION ALL
    SELECT tax_rate_id, tax_rate_name, percent, check_id FROM fee_taxes
)
SELECT tax_rate_id, tax_rate_name, percent FROM taxes JOIN cur_check USING (check_id)
WHERE tax_rate_id IS NOT NULL AND tax_rate_id <> -1
QUALIFY row_number() OVER (PARTITION BY tax_rate_id ORDER BY updated_at DESC NULLS LAST, check_id DESC,
                                                        tax_rate_name DESC NULLS LAST, percent DESC NULLS LAST) = 1
UNION ALL
SELECT -1, 'None', NULL
