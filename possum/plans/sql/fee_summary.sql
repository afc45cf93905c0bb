-- Count and total per surcharge and rate (gratuities included, disabled ones
-- excluded) on current Closed, non-training checks.
WITH usable AS (
    SELECT DISTINCT * FROM check_changes
    WHERE NOT coalesce(truncated, false) AND last_change_type <> 'd'
), checks AS (
    SELECT * FROM (SELECT id AS check_id, location_id, status, is_training,
                          row_number() OVER (PARTITION BY id ORDER BY last_commit_timestamp DESC, sequence_number DESC,
                                                                     src_version DESC, filename DESC) AS newest
                   FROM usable) WHERE newest = 1 AND status = 'Closed' AND NOT coalesce(is_training, false)
), fees AS (
    SELECT * FROM (
        SELECT u.id AS check_id, x.value AS c,
               row_number() OVER (PARTITION BY u.id, try_cast(json_extract_string(x.value, '$.id') AS BIGINT)
                                  ORDER BY u.last_commit_timestamp DESC, u.sequence_number DESC,
                                           u.src_version DESC, u.filename DESC) AS newest
        FROM usable u, json_each(json_extract(u.info, '$.surcharges')) x WHERE json_valid(u.info))
    WHERE newest = 1
)
SELECT k.location_id, try_cast(json_extract_string(c, '$.surchargeId') AS BIGINT) AS surcharge_id,
       json_extract_string(c, '$.type') AS type,
       try_cast(json_extract_string(c, '$.value') AS DECIMAL(18,4)) AS value,
       try_cast(lower(json_extract_string(c, '$.isGratuity')) AS BOOLEAN) AS is_gratuity,
       count(*) AS surcharges,
       coalesce(sum(try_cast(json_extract_string(c, '$.appliedValue') AS DECIMAL(18,2))), 0) AS total
FROM fees f JOIN checks k USING (check_id)
WHERE json_extract_string(c, '$.status') <> 'Disabled'
GROUP BY ALL
