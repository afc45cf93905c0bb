-- Current gift card sold on a check per (check, card line) with the check's fiscal date.
WITH usable AS (
    SELECT DISTINCT * FROM check_changes
    WHERE NOT coalesce(truncated, false) AND last_change_type <> 'd'
), fiscal AS (
    SELECT id AS check_id, max(try_cast(json_extract_string(info, '$.fiscalDate') AS DATE)) AS check_fiscal_date
    FROM usable GROUP BY id
), listed AS (
    SELECT u.id AS check_id, u.last_commit_timestamp, u.sequence_number, u.src_version, u.filename, try_cast(json_extract_string(g.value, '$.id') AS BIGINT) AS card_line_id, g.value AS c
    FROM usable u, json_each(CASE WHEN json_valid(u.gift_cards) THEN u.gift_cards END) g
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY check_id, card_line_id ORDER BY last_commit_timestamp DESC, sequence_number DESC, src_version DESC, filename DESC) AS newest FROM listed
)
SELECT check_id, card_line_id, json_extract_string(c, '$.account') AS account, json_extract_string(c, '$.merchantId') AS merchant_id, try_cast(lower(trim(json_extract_string(c, '$.isReload'))) AS BOOLEAN) AS is_reload, json_extract_string(c, '$.status') AS status, try_cast(json_extract_string(c, '$.amount') AS DECIMAL(18,2)) AS amount, check_fiscal_date AS fiscal_date
FROM ranked LEFT JOIN fiscal USING (check_id)
WHERE newest = 1
