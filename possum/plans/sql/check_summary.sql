-- Current Closed, non-training checks by the local calendar day they closed on.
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
), loc AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_commit_timestamp DESC, sequence_number DESC, src_version DESC, filename DESC) AS n
                   FROM location_changes WHERE NOT coalesce(truncated, false)) WHERE n = 1
)
SELECT k.check_id, k.location_id, CAST(timezone(l.tz_name, k.closed_at) AS DATE) AS day,
       try_cast(json_extract_string(k.balance, '$.net') AS DECIMAL(18,2)) AS net,
       try_cast(json_extract_string(k.balance, '$.surcharge') AS DECIMAL(18,2)) - try_cast(json_extract_string(k.balance, '$.gratuities') AS DECIMAL(18,2)) AS service_charge,
       try_cast(json_extract_string(k.balance, '$.tax') AS DECIMAL(18,2)) AS tax, try_cast(json_extract_string(k.balance, '$.discount') AS DECIMAL(18,2)) AS discount
FROM closed k LEFT JOIN loc l ON l.id = k.location_id
