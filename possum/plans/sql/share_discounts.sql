-- Partner share of discounts: the discount report split into cash discount and other discounts.
WITH base AS (
    -- with adder and approver names and the added time in the location's zone.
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
    ),
    idisc AS (
        SELECT * FROM (
            SELECT u.id AS check_id, try_cast(json_extract_string(i.value, '$.id') AS BIGINT) AS item_id, d.value AS d,
                   row_number() OVER (PARTITION BY u.id, try_cast(json_extract_string(i.value, '$.id') AS BIGINT), try_cast(json_extract_string(d.value, '$.id') AS BIGINT) ORDER BY u.last_commit_timestamp DESC, u.sequence_number DESC, u.src_version DESC, u.filename DESC) AS n
            FROM usable u, json_each(CASE WHEN json_valid(u.items) THEN u.items END) i, json_each(json_extract(i.value, '$.discounts')) d WHERE try_cast(json_extract_string(u.balance, '$.discount') AS DECIMAL(18,2)) > 0) WHERE n = 1
    ),
    cdisc AS (
        SELECT * FROM (
            SELECT u.id AS check_id, d.value AS d,
                   row_number() OVER (PARTITION BY u.id, try_cast(json_extract_string(d.value, '$.id') AS BIGINT) ORDER BY u.last_commit_timestamp DESC, u.sequence_number DESC, u.src_version DESC, u.filename DESC) AS n
            FROM usable u, json_each(json_extract(u.info, '$.discounts')) d WHERE json_valid(u.info) AND try_cast(json_extract_string(u.balance, '$.discount') AS DECIMAL(18,2)) > 0) WHERE n = 1
    ),
    emp AS (
        SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_commit_timestamp DESC, sequence_number DESC, src_version DESC, filename DESC) AS n
                       FROM employee_changes WHERE NOT coalesce(truncated, false)) WHERE n = 1
    ), loc AS (
        SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_commit_timestamp DESC, sequence_number DESC, src_version DESC, filename DESC) AS n
                       FROM location_changes WHERE NOT coalesce(truncated, false)) WHERE n = 1
    ),
    names AS (SELECT id, concat_ws(' ', trim(first_name), trim(last_name)) AS name FROM emp),
    rows_ AS (
        SELECT 'item' AS level, x.check_id, x.item_id, x.d FROM idisc x
        JOIN items i ON i.check_id = x.check_id AND i.item_id = x.item_id
        JOIN closed k ON k.check_id = x.check_id
        WHERE json_extract_string(i.it, '$.status') IN ('Added', 'Sent')
        UNION ALL
        SELECT 'check', x.check_id, -1, x.d FROM cdisc x JOIN closed k ON k.check_id = x.check_id
    )
    SELECT r.level, r.check_id, r.item_id, try_cast(json_extract_string(r.d, '$.id') AS BIGINT) AS discount_id, k.location_id, k.fiscal_date,
           upper(trim(json_extract_string(r.d, '$.reason'))) AS reason, try_cast(json_extract_string(r.d, '$.appliedValue') AS DECIMAL(18,2)) AS applied_value,
           coalesce(try_cast(json_extract_string(r.d, '$.adddedByEmployeeId') AS BIGINT), try_cast(json_extract_string(r.d, '$.addedByEmployeeId') AS BIGINT)) AS added_by_employee_id,
           coalesce(a.name, 'None') AS added_by_name, coalesce(p.name, 'None') AS approved_by_name,
           timezone(l.tz_name, try_cast(json_extract_string(r.d, '$.addedAt') AS TIMESTAMPTZ)) AS added_at_local
    FROM rows_ r JOIN checks k USING (check_id)
    LEFT JOIN loc l ON l.id = k.location_id
    LEFT JOIN names a ON a.id = coalesce(try_cast(json_extract_string(r.d, '$.adddedByEmployeeId') AS BIGINT), try_cast(json_extract_string(r.d, '$.addedByEmployeeId') AS BIGINT))
    LEFT JOIN names p ON p.id = try_cast(json_extract_string(r.d, '$.approvedByEmployeeId') AS BIGINT)
    WHERE json_extract_string(r.d, '$.status') <> 'Disabled' AND try_cast(json_extract_string(r.d, '$.appliedValue') AS DECIMAL(18,2)) > 0
)
SELECT b.level, b.check_id, b.item_id, b.discount_id, b.location_id, b.fiscal_date, b.reason,
       CAST(CASE WHEN upper(trim(b.reason)) = 'CASHDISCOUNT' THEN b.applied_value ELSE 0 END AS DECIMAL(18,2)) AS cash_discount,
       CAST(b.applied_value - CASE WHEN upper(trim(b.reason)) = 'CASHDISCOUNT' THEN b.applied_value ELSE 0 END AS DECIMAL(18,2)) AS other_discount
FROM base b
