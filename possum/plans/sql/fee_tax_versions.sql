-- Current tax on a surcharge per (check, surcharge line, array position); a missing amount is 0.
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
