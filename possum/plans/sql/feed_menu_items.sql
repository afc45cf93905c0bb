-- Distinct menu items on closed checks with major and minor category.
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
), menu AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_commit_timestamp DESC, sequence_number DESC, src_version DESC, filename DESC) AS n
                   FROM menu_item_changes WHERE NOT coalesce(truncated, false)) WHERE n = 1
),
seen AS (
    SELECT try_cast(json_extract_string(i.it, '$.menuItem.menuItemId') AS BIGINT) AS menu_item_id,
           arg_min(json_extract_string(i.it, '$.menuItem.name'), (i.check_id, i.item_id)) AS item_name
    FROM items i JOIN closed k USING (check_id) GROUP BY 1
)
SELECT s.menu_item_id, coalesce(trim(m.name), trim(s.item_name)) AS name,
       CASE WHEN m.id IS NULL THEN 'None' ELSE m.cogs_category_name END AS major_category,
       CASE WHEN m.id IS NULL THEN 'None' ELSE m.report_category_name END AS minor_category
FROM seen s LEFT JOIN menu m ON m.id = s.menu_item_id
