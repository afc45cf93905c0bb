-- Partner share of non-gratuity fees: the fee report with organization.
WITH base AS (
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
    ), surch AS (
        SELECT * FROM (
            SELECT u.id AS check_id, try_cast(json_extract_string(x.value, '$.id') AS BIGINT) AS surcharge_line_id, x.value AS s, u.sequence_number,
                   row_number() OVER (PARTITION BY u.id, try_cast(json_extract_string(x.value, '$.id') AS BIGINT) ORDER BY u.last_commit_timestamp DESC, u.sequence_number DESC, u.src_version DESC, u.filename DESC) AS n
            FROM usable u, json_each(json_extract(u.info, '$.surcharges')) x WHERE json_valid(u.info)) WHERE n = 1
    )
    SELECT s.check_id, s.surcharge_line_id, k.location_id, k.fiscal_date, try_cast(json_extract_string(s.s, '$.surchargeId') AS BIGINT) AS surcharge_id,
           json_extract_string(s.s, '$.type') AS type,
           try_cast(json_extract_string(s.s, '$.value') AS DECIMAL(18,4)) AS value, try_cast(json_extract_string(s.s, '$.appliedValue') AS DECIMAL(18,2)) AS applied_value
    FROM surch s JOIN closed k USING (check_id)
    WHERE NOT coalesce(try_cast(lower(json_extract_string(s.s, '$.isGratuity')) AS BOOLEAN), false)
      AND json_extract_string(s.s, '$.status') <> 'Disabled'
),
loc AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_commit_timestamp DESC, sequence_number DESC, src_version DESC, filename DESC) AS n
                   FROM location_changes WHERE NOT coalesce(truncated, false)) WHERE n = 1
)
SELECT b.check_id, b.surcharge_line_id, l.organization_id, b.location_id, b.fiscal_date, b.surcharge_id, b.applied_value
FROM base b LEFT JOIN loc l ON l.id = b.location_id
