-- Every current surcharge keyed by check number and id.
WITH usable AS (
    SELECT DISTINCT * FROM check_changes
    WHERE NOT coalesce(truncated, false) AND last_change_type <> 'd'
), checks AS (
    SELECT * FROM (
        SELECT *, id AS check_id,
               row_number() OVER (PARTITION BY id ORDER BY last_commit_timestamp DESC, sequence_number DESC, src_version DESC, filename DESC) AS newest,
               max(try_cast(json_extract_string(info, '$.fiscalDate') AS DATE)) OVER (PARTITION BY id) AS fiscal_date
        FROM usable) WHERE newest = 1
), surch AS (
    SELECT * FROM (
        SELECT u.id AS check_id, try_cast(json_extract_string(x.value, '$.id') AS BIGINT) AS surcharge_line_id, x.value AS s, u.sequence_number,
               row_number() OVER (PARTITION BY u.id, try_cast(json_extract_string(x.value, '$.id') AS BIGINT) ORDER BY u.last_commit_timestamp DESC, u.sequence_number DESC, u.src_version DESC, u.filename DESC) AS n
        FROM usable u, json_each(json_extract(u.info, '$.surcharges')) x WHERE json_valid(u.info)) WHERE n = 1
)
SELECT s.check_id, s.surcharge_line_id, k.number || '.' || CAST(s.check_id AS VARCHAR) AS check_key,
       coalesce(try_cast(json_extract_string(s.s, '$.appliedValue') AS DECIMAL(18,2)), 0) AS amount, try_cast(json_extract_string(s.s, '$.surchargeId') AS BIGINT) AS surcharge_id
FROM surch s JOIN checks k USING (check_id)
