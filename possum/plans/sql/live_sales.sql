-- Items of the latest usable row of each check on the newest fiscal day, open checks excluded.
WITH rows_ AS (
    SELECT *, try_cast(json_extract_string(info, '$.fiscalDate') AS DATE) AS day
    FROM check_changes WHERE NOT coalesce(truncated, false) AND json_valid(items)
), cur AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_commit_timestamp DESC, sequence_number DESC, src_version DESC, filename DESC) AS n FROM rows_) WHERE n = 1
)
SELECT c.id AS check_id, try_cast(json_extract_string(e.value, '$.id') AS BIGINT) AS item_id, c.location_id, c.status AS check_status,
       json_extract_string(e.value, '$.status') AS item_status,
       try_cast(json_extract_string(e.value, '$.quantity') AS DECIMAL(18,4)) AS quantity,
       try_cast(json_extract_string(e.value, '$.gross') AS DECIMAL(18,2)) AS gross, try_cast(json_extract_string(e.value, '$.discount') AS DECIMAL(18,2)) AS item_discount,
       try_cast(json_extract_string(e.value, '$.gross') AS DECIMAL(18,2)) - try_cast(json_extract_string(e.value, '$.discount') AS DECIMAL(18,2)) AS net,
       CASE WHEN json_extract_string(e.value, '$.status') = 'Voided' OR c.status IN ('Voided', 'MergeVoided')
            THEN try_cast(json_extract_string(e.value, '$.gross') AS DECIMAL(18,2)) ELSE 0 END AS void_amount
FROM cur c, json_each(c.items) e
WHERE c.day = (SELECT max(day) FROM rows_) AND c.status <> 'Opened' AND NOT coalesce(c.is_training, false)
