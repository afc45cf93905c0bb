-- Item lines of closed checks, any item status, with server and the server's job.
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
), emp AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_commit_timestamp DESC, sequence_number DESC, src_version DESC, filename DESC) AS n
                   FROM employee_changes WHERE NOT coalesce(truncated, false)) WHERE n = 1
)
SELECT i.check_id, i.item_id, k.location_id, k.fiscal_date, try_cast(json_extract_string(i.it, '$.menuItem.menuItemId') AS BIGINT) AS menu_item_id,
       json_extract_string(i.it, '$.status') AS item_status, k.employee_id AS server_id,
       coalesce(e.job_position_id, -1) AS job_position_id,
       try_cast(json_extract_string(i.it, '$.quantity') AS DECIMAL(18,4)) AS quantity,
       try_cast(json_extract_string(i.it, '$.appliedAmount') AS DECIMAL(18,2)) AS applied_amount
FROM items i JOIN closed k USING (check_id) LEFT JOIN emp e ON e.id = k.employee_id
