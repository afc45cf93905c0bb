-- Current audit-trail event per (check, position) with void and discount flags.
WITH usable AS (
    SELECT DISTINCT * FROM check_changes
    WHERE NOT coalesce(truncated, false) AND last_change_type <> 'd'
), fiscal AS (
    SELECT id AS check_id, max(try_cast(json_extract_string(info, '$.fiscalDate') AS DATE)) AS check_fiscal_date
    FROM usable GROUP BY id
), listed AS (
    SELECT u.id AS check_id, u.last_commit_timestamp, u.sequence_number, u.src_version, u.filename, CAST(a.key AS INTEGER) AS activity_index, a.value AS c,
           list_filter(list_transform(json_extract(u.activities, '$[*]'), lambda e: CASE WHEN lower(json_extract_string(e, '$.type')) LIKE '%void%' AND json_extract_string(e, '$.type') LIKE 'Item%' THEN try_cast(json_extract_string(e, '$.updatedUuid') AS BIGINT) END), lambda x: x IS NOT NULL) AS voided_items
    FROM usable u, json_each(CASE WHEN json_valid(u.activities) THEN u.activities END) a
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY check_id, activity_index ORDER BY last_commit_timestamp DESC, sequence_number DESC, src_version DESC, filename DESC) AS newest FROM listed
)
SELECT check_id, activity_index, json_extract_string(c, '$.type') AS type, try_cast(json_extract_string(c, '$.performedAt') AS TIMESTAMPTZ) AS performed_at, lower(json_extract_string(c, '$.type')) LIKE '%void%' AS is_void, lower(json_extract_string(c, '$.type')) LIKE '%discount%' AS is_discount, CASE WHEN json_extract_string(c, '$.type') LIKE 'Item%' THEN 'item' ELSE 'check' END AS level, try_cast(json_extract_string(c, '$.updatedUuid') AS BIGINT) AS item_id, try_cast(json_extract_string(c, '$.actor.performedByEmployeeId') AS BIGINT) AS performed_by, try_cast(json_extract_string(c, '$.actor.approvedByEmployeeId') AS BIGINT) AS approved_by, coalesce(list_contains(voided_items, try_cast(json_extract_string(c, '$.updatedUuid') AS BIGINT)), false) AS item_voided
FROM ranked
WHERE newest = 1
