-- One row per current modifier of a sold item; sales = item quantity x price.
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
), items AS (
    SELECT * FROM (
        SELECT u.id AS check_id, try_cast(json_extract_string(e.value, '$.id') AS BIGINT) AS item_id, e.value AS it,
               u.sequence_number,
               row_number() OVER (PARTITION BY u.id, try_cast(json_extract_string(e.value, '$.id') AS BIGINT) ORDER BY u.last_commit_timestamp DESC, u.sequence_number DESC, u.src_version DESC, u.filename DESC) AS n
        FROM usable u, json_each(CASE WHEN json_valid(u.items) THEN u.items END) e) WHERE n = 1
), sold AS (
    SELECT i.*, k.location_id, k.fiscal_date, k.balance FROM items i JOIN closed k USING (check_id)
    WHERE json_extract_string(i.it, '$.status') IN ('Added', 'Sent')
), modrows AS (
    SELECT * FROM (
        SELECT u.id AS check_id, try_cast(json_extract_string(i.value, '$.id') AS BIGINT) AS item_id, CAST(m.key AS INTEGER) AS modifier_index, m.value AS m,
               row_number() OVER (PARTITION BY u.id, try_cast(json_extract_string(i.value, '$.id') AS BIGINT), m.key ORDER BY u.last_commit_timestamp DESC, u.sequence_number DESC, u.src_version DESC, u.filename DESC) AS n
        FROM usable u, json_each(CASE WHEN json_valid(u.items) THEN u.items END) i, json_each(json_extract(i.value, '$.modifiers')) m) WHERE n = 1
)
SELECT m.check_id, m.item_id, m.modifier_index, s.location_id, s.fiscal_date, try_cast(json_extract_string(s.it, '$.menuItem.menuItemId') AS BIGINT) AS menu_item_id,
       json_extract_string(m.m, '$.groupName') AS group_name, json_extract_string(m.m, '$.name') AS modifier_name,
       json_extract_string(m.m, '$.type') AS modifier_type,
       try_cast(json_extract_string(s.it, '$.quantity') AS DECIMAL(18,4)) AS quantity, try_cast(json_extract_string(m.m, '$.price') AS DECIMAL(18,2)) AS price,
       CAST(try_cast(json_extract_string(s.it, '$.quantity') AS DECIMAL(18,4)) * try_cast(json_extract_string(m.m, '$.price') AS DECIMAL(18,2)) AS DECIMAL(18,2)) AS sales
FROM modrows m JOIN sold s USING (check_id, item_id)
