-- Accounting-ledger payments: the tender report with the pre-tip amount as base amount.
WITH base AS (
    WITH usable AS (
        SELECT DISTINCT * FROM check_changes
        WHERE NOT coalesce(truncated, false) AND last_change_type <> 'd'
    ), checks AS (
        SELECT * FROM (SELECT id AS check_id, location_id, is_training,
                              row_number() OVER (PARTITION BY id ORDER BY last_commit_timestamp DESC, sequence_number DESC,
                                                                         src_version DESC, filename DESC) AS newest
                       FROM usable) WHERE newest = 1
    ), pays AS (
        SELECT * FROM (
            SELECT u.id AS check_id, try_cast(json_extract_string(p.value, '$.id') AS BIGINT) AS payment_id,
                   p.value AS c, try_cast(json_extract_string(u.info, '$.fiscalDate') AS DATE) AS fiscal_date,
                   row_number() OVER (PARTITION BY u.id, try_cast(json_extract_string(p.value, '$.id') AS BIGINT)
                                      ORDER BY u.last_commit_timestamp DESC, u.sequence_number DESC,
                                               u.src_version DESC, u.filename DESC) AS newest
            FROM usable u, json_each(CASE WHEN json_valid(u.payments) THEN u.payments END) p)
        WHERE newest = 1
    ), typed AS (
        SELECT check_id, payment_id, fiscal_date,
               json_extract_string(c, '$.paymentType') AS payment_type,
               try_cast(json_extract_string(c, '$.paymentMethodId') AS BIGINT) AS payment_method_id,
               coalesce(array_to_string(list_transform(string_split(lower(nullif(trim(json_extract_string(c, '$.ccData.cardBrand')), '')), ' '),
                                                       lambda w: upper(substr(w, 1, 1)) || substr(w, 2)), ' '), 'None') AS card_brand,
               CASE WHEN json_extract_string(c, '$.paymentType') = 'Cash'
                    THEN try_cast(json_extract_string(c, '$.amountAppliedToCheck') AS DECIMAL(18,2))
                    ELSE try_cast(json_extract_string(c, '$.total') AS DECIMAL(18,2)) END AS amount,
               try_cast(json_extract_string(c, '$.tip') AS DECIMAL(18,2)) AS tip
        FROM pays WHERE json_extract_string(c, '$.paymentStatus') = 'Success'
    )
    SELECT t.check_id, t.payment_id, c.location_id, t.fiscal_date, t.payment_type, t.payment_method_id,
           t.card_brand, t.amount, t.tip, t.amount - t.tip AS pre_tip
    FROM typed t JOIN checks c USING (check_id)
    WHERE NOT coalesce(c.is_training, false)
)
SELECT check_id, payment_id, location_id, fiscal_date, payment_method_id, pre_tip AS base_amount, tip
FROM base
