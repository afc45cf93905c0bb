-- Enabled gratuities from the info.surcharges of each current Closed, non-training check's own version.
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
), lines AS (
    SELECT k.check_id, try_cast(json_extract_string(s.value, '$.id') AS BIGINT) AS surcharge_line_id, k.location_id,
           k.fiscal_date, k.employee_id, try_cast(json_extract_string(s.value, '$.value') AS DECIMAL(18,4)) AS value,
           try_cast(json_extract_string(s.value, '$.appliedValue') AS DECIMAL(18,2)) AS applied_value,
           CAST(s.key AS INTEGER) AS pos
    FROM closed k, json_each(json_extract(CASE WHEN json_valid(k.info) THEN k.info END, '$.surcharges')) s
    WHERE coalesce(lower(json_extract_string(s.value, '$.isGratuity')) = 'true', false)
      AND json_extract_string(s.value, '$.status') = 'Enabled'
)
SELECT check_id, surcharge_line_id, location_id, fiscal_date, employee_id, value, applied_value
FROM lines QUALIFY row_number() OVER (PARTITION BY check_id, surcharge_line_id ORDER BY pos) = 1
