-- NULL foreign keys among current rows (delete rows kept as versions).
WITH c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_commit_timestamp DESC, sequence_number DESC, src_version DESC, filename DESC) AS n FROM check_changes WHERE NOT coalesce(truncated, false)) WHERE n = 1),
s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_commit_timestamp DESC, sequence_number DESC, src_version DESC, filename DESC) AS n FROM shift_changes WHERE NOT coalesce(truncated, false)) WHERE n = 1),
t AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_commit_timestamp DESC, sequence_number DESC, src_version DESC, filename DESC) AS n FROM card_txn_changes WHERE NOT coalesce(truncated, false)) WHERE n = 1),
e AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_commit_timestamp DESC, sequence_number DESC, src_version DESC, filename DESC) AS n FROM employee_changes WHERE NOT coalesce(truncated, false)) WHERE n = 1),
m AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_commit_timestamp DESC, sequence_number DESC, src_version DESC, filename DESC) AS n FROM menu_item_changes WHERE NOT coalesce(truncated, false)) WHERE n = 1),
g AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_commit_timestamp DESC, sequence_number DESC, src_version DESC, filename DESC) AS n FROM giftcard_txn_changes WHERE NOT coalesce(truncated, false)) WHERE n = 1)
SELECT 'check_changes' AS table_name, 'employee_id' AS column_name, count(*) AS current_rows, count(*) FILTER (WHERE employee_id IS NULL) AS null_count FROM c
UNION ALL SELECT 'check_changes', 'day_part_id', count(*), count(*) FILTER (WHERE day_part_id IS NULL) FROM c
UNION ALL SELECT 'check_changes', 'order_type_id', count(*), count(*) FILTER (WHERE order_type_id IS NULL) FROM c
UNION ALL SELECT 'check_changes', 'status_reason_id', count(*), count(*) FILTER (WHERE status_reason_id IS NULL) FROM c
UNION ALL SELECT 'shift_changes', 'employee_id', count(*), count(*) FILTER (WHERE employee_id IS NULL) FROM s
UNION ALL SELECT 'card_txn_changes', 'check_id', count(*), count(*) FILTER (WHERE check_id IS NULL) FROM t
UNION ALL SELECT 'employee_changes', 'job_position_id', count(*), count(*) FILTER (WHERE job_position_id IS NULL) FROM e
UNION ALL SELECT 'menu_item_changes', 'report_category_id', count(*), count(*) FILTER (WHERE report_category_id IS NULL) FROM m
UNION ALL SELECT 'giftcard_txn_changes', 'pos_check_id', count(*), count(*) FILTER (WHERE pos_check_id IS NULL) FROM g
