-- Positive fee taxes of closed checks, not aggregated.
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
), feetax AS (
    SELECT * FROM (
        SELECT u.id AS check_id, try_cast(json_extract_string(x.value, '$.id') AS BIGINT) AS surcharge_line_id, CAST(t.key AS INTEGER) AS tax_index, t.value AS t,
               row_number() OVER (PARTITION BY u.id, try_cast(json_extract_string(x.value, '$.id') AS BIGINT), t.key ORDER BY u.last_commit_timestamp DESC, u.sequence_number DESC, u.src_version DESC, u.filename DESC) AS n
        FROM usable u, json_each(json_extract(u.info, '$.surcharges')) x, json_each(json_extract(x.value, '$.taxes')) t WHERE json_valid(u.info)) WHERE n = 1
)
SELECT f.check_id, f.surcharge_line_id, f.tax_index, k.location_id, k.fiscal_date, try_cast(json_extract_string(f.t, '$.taxRateId') AS BIGINT) AS tax_rate_id,
       json_extract_string(f.t, '$.taxRateName') AS tax_rate_name, coalesce(try_cast(json_extract_string(f.t, '$.tax') AS DECIMAL(18,2)), 0) AS tax
FROM feetax f JOIN closed k USING (check_id) WHERE coalesce(try_cast(json_extract_string(f.t, '$.tax') AS DECIMAL(18,2)), 0) > 0
