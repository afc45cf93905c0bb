-- Groups of fully identical stored rows (NULL equal to NULL) in every change log.
SELECT 'organization_changes' AS table_name, id, sequence_number, src_version, CAST(NULL AS BIGINT) AS job_position_id, copies, load_timestamp AS latest_load
FROM (SELECT *, count(*) AS copies FROM organization_changes GROUP BY ALL) WHERE copies > 1
UNION ALL
SELECT 'location_changes' AS table_name, id, sequence_number, src_version, CAST(NULL AS BIGINT) AS job_position_id, copies, load_timestamp AS latest_load
FROM (SELECT *, count(*) AS copies FROM location_changes GROUP BY ALL) WHERE copies > 1
UNION ALL
SELECT 'job_position_changes' AS table_name, id, sequence_number, src_version, CAST(NULL AS BIGINT) AS job_position_id, copies, load_timestamp AS latest_load
FROM (SELECT *, count(*) AS copies FROM job_position_changes GROUP BY ALL) WHERE copies > 1
UNION ALL
SELECT 'menu_item_changes' AS table_name, id, sequence_number, src_version, CAST(NULL AS BIGINT) AS job_position_id, copies, load_timestamp AS latest_load
FROM (SELECT *, count(*) AS copies FROM menu_item_changes GROUP BY ALL) WHERE copies > 1
UNION ALL
SELECT 'overtime_rule_changes' AS table_name, id, sequence_number, src_version, job_position_id, copies, load_timestamp AS latest_load
FROM (SELECT *, count(*) AS copies FROM overtime_rule_changes GROUP BY ALL) WHERE copies > 1
UNION ALL
SELECT 'employee_changes' AS table_name, id, sequence_number, src_version, CAST(NULL AS BIGINT) AS job_position_id, copies, load_timestamp AS latest_load
FROM (SELECT *, count(*) AS copies FROM employee_changes GROUP BY ALL) WHERE copies > 1
UNION ALL
SELECT 'shift_changes' AS table_name, id, sequence_number, src_version, CAST(NULL AS BIGINT) AS job_position_id, copies, load_timestamp AS latest_load
FROM (SELECT *, count(*) AS copies FROM shift_changes GROUP BY ALL) WHERE copies > 1
UNION ALL
SELECT 'break_changes' AS table_name, id, sequence_number, src_version, CAST(NULL AS BIGINT) AS job_position_id, copies, load_timestamp AS latest_load
FROM (SELECT *, count(*) AS copies FROM break_changes GROUP BY ALL) WHERE copies > 1
UNION ALL
SELECT 'check_changes' AS table_name, id, sequence_number, src_version, CAST(NULL AS BIGINT) AS job_position_id, copies, load_timestamp AS latest_load
FROM (SELECT *, count(*) AS copies FROM check_changes GROUP BY ALL) WHERE copies > 1
UNION ALL
SELECT 'card_txn_changes' AS table_name, id, sequence_number, src_version, CAST(NULL AS BIGINT) AS job_position_id, copies, load_timestamp AS latest_load
FROM (SELECT *, count(*) AS copies FROM card_txn_changes GROUP BY ALL) WHERE copies > 1
UNION ALL
SELECT 'giftcard_txn_changes' AS table_name, id, sequence_number, src_version, CAST(NULL AS BIGINT) AS job_position_id, copies, load_timestamp AS latest_load
FROM (SELECT *, count(*) AS copies FROM giftcard_txn_changes GROUP BY ALL) WHERE copies > 1
UNION ALL
SELECT 'payinout_changes' AS table_name, id, sequence_number, src_version, CAST(NULL AS BIGINT) AS job_position_id, copies, load_timestamp AS latest_load
FROM (SELECT *, count(*) AS copies FROM payinout_changes GROUP BY ALL) WHERE copies > 1
