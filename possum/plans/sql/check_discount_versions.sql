-- Current check-level discount per (check, discount) from versions with a positive header discount.
WITH usable AS (
    SELECT DISTINCT * FROM check_changes
    WHERE NOT coalesce(truncated, false) AND last_change_type <> 'd'
), fiscal AS (
    SELECT id AS check_id, max(try_cast(json_extract_string(info, '$.fiscalDate') AS DATE)) AS check_fiscal_date
    FROM usable GROUP BY id
), listed AS (
    SELECT u.id AS check_id, u.last_commit_timestamp, u.sequence_number, u.src_version, u.filename, try_cast(json_extract_string(d.value, '$.id') AS BIGINT) AS discount_id, d.value AS c
    FROM usable u, json_each(json_extract(u.info, '$.discounts')) d
    WHERE json_valid(u.info) AND try_cast(json_extract_string(u.balance, '$.discount') AS DECIMAL(18,2)) > 0
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY check_id, discount_id ORDER BY last_commit_timestamp DESC, sequence_number DESC, src_version DESC, filename DESC) AS newest FROM listed
)
SELECT check_id, discount_id, try_cast(json_extract_string(c, '$.standardDiscountId') AS BIGINT) AS standard_discount_id, json_extract_string(c, '$.type') AS type, try_cast(json_extract_string(c, '$.value') AS DECIMAL(18,4)) AS value, try_cast(json_extract_string(c, '$.appliedValue') AS DECIMAL(18,2)) AS applied_value, json_extract_string(c, '$.status') AS status, upper(json_extract_string(c, '$.reason')) AS reason, coalesce(try_cast(json_extract_string(c, '$.adddedByEmployeeId') AS BIGINT), try_cast(json_extract_string(c, '$.addedByEmployeeId') AS BIGINT)) AS added_by_employee_id, try_cast(json_extract_string(c, '$.approvedByEmployeeId') AS BIGINT) AS approved_by_employee_id
FROM ranked
WHERE newest = 1
