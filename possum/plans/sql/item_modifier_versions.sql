-- Current modifier per (check, item, array position).
WITH usable AS (
    SELECT DISTINCT * FROM check_changes
    WHERE NOT coalesce(truncated, false) AND last_change_type <> 'd'
), fiscal AS (
    SELECT id AS check_id, max(try_cast(json_extract_string(info, '$.fiscalDate') AS DATE)) AS check_fiscal_date
    FROM usable GROUP BY id
), listed AS (
    SELECT u.id AS check_id, u.last_commit_timestamp, u.sequence_number, u.src_version, u.filename, try_cast(json_extract_string(i.value, '$.id') AS BIGINT) AS item_id,
           CAST(m.key AS INTEGER) AS modifier_index, m.value AS c
    FROM usable u, json_each(CASE WHEN json_valid(u.items) THEN u.items END) i, json_each(json_extract(i.value, '$.modifiers')) m
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY check_id, item_id, modifier_index ORDER BY last_commit_timestamp DESC, sequence_number DESC, src_version DESC, filename DESC) AS newest FROM listed
)
SELECT check_id, item_id, modifier_index, try_cast(json_extract_string(c, '$.groupId') AS BIGINT) AS group_id, json_extract_string(c, '$.groupName') AS group_name, json_extract_string(c, '$.name') AS name, json_extract_string(c, '$.type') AS type, try_cast(json_extract_string(c, '$.price') AS DECIMAL(18,2)) AS price
FROM ranked
WHERE newest = 1
