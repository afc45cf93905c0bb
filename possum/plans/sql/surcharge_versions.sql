-- Current surcharge (fee or gratuity) per check surcharge line.
WITH usable AS (
    SELECT DISTINCT * FROM check_changes
    WHERE NOT coalesce(truncated, false) AND last_change_type <> 'd'
), fiscal AS (
    SELECT id AS check_id, max(try_cast(json_extract_string(info, '$.fiscalDate') AS DATE)) AS check_fiscal_date
    FROM usable GROUP BY id
), listed AS (
    SELECT u.id AS check_id, u.last_commit_timestamp, u.sequence_number, u.src_version, u.filename, try_cast(json_extract_string(x.value, '$.id') AS BIGINT) AS surcharge_line_id, x.value AS c
    FROM usable u, json_each(json_extract(u.info, '$.surcharges')) x
    WHERE json_valid(u.info)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY check_id, surcharge_line_id ORDER BY last_commit_timestamp DESC, sequence_number DESC, src_version DESC, filename DESC) AS newest FROM listed
)
SELECT check_id, surcharge_line_id, try_cast(json_extract_string(c, '$.surchargeId') AS BIGINT) AS surcharge_id, json_extract_string(c, '$.type') AS type, json_extract_string(c, '$.status') AS status, try_cast(lower(trim(json_extract_string(c, '$.isGratuity'))) AS BOOLEAN) AS is_gratuity, try_cast(lower(trim(json_extract_string(c, '$.isTaxable'))) AS BOOLEAN) AS is_taxable, try_cast(json_extract_string(c, '$.value') AS DECIMAL(18,4)) AS value, try_cast(json_extract_string(c, '$.appliedValue') AS DECIMAL(18,2)) AS applied_value, coalesce(try_cast(lower(trim(json_extract_string(c, '$.printOnReceip'))) AS BOOLEAN), try_cast(lower(trim(json_extract_string(c, '$.printOnReceipt'))) AS BOOLEAN)) AS print_on_receipt
FROM ranked
WHERE newest = 1
