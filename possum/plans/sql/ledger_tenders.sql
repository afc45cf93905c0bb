-- Payment methods used on current checks, each with its most frequent payment type, plus the unknown member.
WITH base AS (
    WITH usable AS (
        SELECT DISTINCT * FROM check_changes
        WHERE NOT coalesce(truncated, false) AND last_change_type <> 'd'
    ), fiscal AS (
        SELECT id AS check_id, max(try_cast(json_extract_string(info, '$.fiscalDate') AS DATE)) AS check_fiscal_date
        FROM usable GROUP BY id
    ), listed AS (
        SELECT u.id AS check_id, u.last_commit_timestamp, u.sequence_number, u.src_version, u.filename, try_cast(json_extract_string(p.value, '$.id') AS BIGINT) AS payment_id, p.value AS c,
               try_cast(json_extract_string(u.info, '$.fiscalDate') AS DATE) AS version_fiscal_date
        FROM usable u, json_each(CASE WHEN json_valid(u.payments) THEN u.payments END) p
    ), ranked AS (
        SELECT *, row_number() OVER (PARTITION BY check_id, payment_id ORDER BY last_commit_timestamp DESC, sequence_number DESC, src_version DESC, filename DESC) AS newest FROM listed
    )
    SELECT check_id, payment_id, try_cast(json_extract_string(c, '$.paymentMethodId') AS BIGINT) AS payment_method_id, json_extract_string(c, '$.paymentType') AS payment_type, json_extract_string(c, '$.paymentStatus') AS payment_status, try_cast(json_extract_string(c, '$.tip') AS DECIMAL(18,2)) AS tip, try_cast(json_extract_string(c, '$.amountAppliedToCheck') AS DECIMAL(18,2)) AS amount_applied, try_cast(json_extract_string(c, '$.change') AS DECIMAL(18,2)) AS change, try_cast(json_extract_string(c, '$.total') AS DECIMAL(18,2)) AS total, coalesce(array_to_string(list_transform(string_split(lower(nullif(trim(json_extract_string(c, '$.ccData.cardBrand')), '')), ' '), lambda w: upper(substr(w, 1, 1)) || substr(w, 2)), ' '), 'None') AS card_brand, try_cast(json_extract_string(c, '$.ccData.transactionID') AS BIGINT) AS transaction_id, json_extract_string(c, '$.ccData.batchNumber') AS batch_number, version_fiscal_date AS fiscal_date
    FROM ranked
    WHERE newest = 1
), usable_checks AS (
    SELECT DISTINCT * FROM check_changes
    WHERE NOT coalesce(truncated, false) AND last_change_type <> 'd'
), cur_check AS (
    SELECT DISTINCT id AS check_id FROM usable_checks
), counted AS (
    SELECT payment_method_id, payment_type, count(*) AS n
    FROM base JOIN cur_check USING (check_id)
    WHERE payment_method_id IS NOT NULL AND payment_method_id <> -1
    GROUP BY ALL
)
SELECT payment_method_id, payment_type FROM counted
QUALIFY row_number() OVER (PARTITION BY payment_method_id ORDER BY n DESC, payment_type ASC NULLS FIRST) = 1
UNION ALL
SELECT -1, 'None'
