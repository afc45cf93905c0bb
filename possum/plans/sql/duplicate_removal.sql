-- Rows before and after keeping one copy of each distinct row, per change log.
SELECT 'organization_changes' AS table_name, count(*) AS rows_before, (SELECT count(*) FROM (SELECT DISTINCT * FROM organization_changes)) AS rows_after,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM organization_changes)) AS removed FROM organization_changes
UNION ALL
SELECT 'location_changes' AS table_name, count(*) AS rows_before, (SELECT count(*) FROM (SELECT DISTINCT * FROM location_changes)) AS rows_after,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM location_changes)) AS removed FROM location_changes
UNION ALL
SELECT 'job_position_changes' AS table_name, count(*) AS rows_before, (SELECT count(*) FROM (SELECT DISTINCT * FROM job_position_changes)) AS rows_after,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM job_position_changes)) AS removed FROM job_position_changes
UNION ALL
SELECT 'menu_item_changes' AS table_name, count(*) AS rows_before, (SELECT count(*) FROM (SELECT DISTINCT * FROM menu_item_changes)) AS rows_after,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM menu_item_changes)) AS removed FROM menu_item_changes
UNION ALL
SELECT 'overtime_rule_changes' AS table_name, count(*) AS rows_before, (SELECT count(*) FROM (SELECT DISTINCT * FROM overtime_rule_changes)) AS rows_after,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM overtime_rule_changes)) AS removed FROM overtime_rule_changes
UNION ALL
SELECT 'employee_changes' AS table_name, count(*) AS rows_before, (SELECT count(*) FROM (SELECT DISTINCT * FROM employee_changes)) AS rows_after,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM employee_changes)) AS removed FROM employee_changes
UNION ALL
SELECT 'shift_changes' AS table_name, count(*) AS rows_before, (SELECT count(*) FROM (SELECT DISTINCT * FROM shift_changes)) AS rows_after,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shift_changes)) AS removed FROM shift_changes
UNION ALL
SELECT 'break_changes' AS table_name, count(*) AS rows_before, (SELECT count(*) FROM (SELECT DISTINCT * FROM break_changes)) AS rows_after,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM break_changes)) AS removed FROM break_changes
UNION ALL
SELECT 'check_changes' AS table_name, count(*) AS rows_before, (SELECT count(*) FROM (SELECT DISTINCT * FROM check_changes)) AS rows_after,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM check_changes)) AS removed FROM check_changes
UNION ALL
SELECT 'card_txn_changes' AS table_name, count(*) AS rows_before, (SELECT count(*) FROM (SELECT DISTINCT * FROM card_txn_changes)) AS rows_after,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM card_txn_changes)) AS removed FROM card_txn_changes
UNION ALL
SELECT 'giftcard_txn_changes' AS table_name, count(*) AS rows_before, (SELECT count(*) FROM (SELECT DISTINCT * FROM giftcard_txn_changes)) AS rows_after,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM giftcard_txn_changes)) AS removed FROM giftcard_txn_changes
UNION ALL
SELECT 'payinout_changes' AS table_name, count(*) AS rows_before, (SELECT count(*) FROM (SELECT DISTINCT * FROM payinout_changes)) AS rows_after,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM payinout_changes)) AS removed FROM payinout_changes
