-- Type-2 versions of the reference and employee dimensions.
WITH rows_ AS (
    SELECT DISTINCT 'organization' AS entity, CAST(id AS VARCHAR) AS natural_key, last_commit_timestamp, sequence_number, src_version, filename, last_change_type FROM organization_changes WHERE NOT coalesce(truncated, false)
    UNION ALL SELECT DISTINCT 'location', CAST(id AS VARCHAR), last_commit_timestamp, sequence_number, src_version, filename, last_change_type FROM location_changes WHERE NOT coalesce(truncated, false)
    UNION ALL SELECT DISTINCT 'job_position', CAST(id AS VARCHAR), last_commit_timestamp, sequence_number, src_version, filename, last_change_type FROM job_position_changes WHERE NOT coalesce(truncated, false)
    UNION ALL SELECT DISTINCT 'menu_item', CAST(id AS VARCHAR), last_commit_timestamp, sequence_number, src_version, filename, last_change_type FROM menu_item_changes WHERE NOT coalesce(truncated, false)
    UNION ALL SELECT DISTINCT 'overtime_rule', CAST(id AS VARCHAR) || '.' || CAST(job_position_id AS VARCHAR), last_commit_timestamp, sequence_number, src_version, filename, last_change_type FROM overtime_rule_changes WHERE NOT coalesce(truncated, false)
    UNION ALL SELECT DISTINCT 'employee', CAST(id AS VARCHAR), last_commit_timestamp, sequence_number, src_version, filename, last_change_type FROM employee_changes WHERE NOT coalesce(truncated, false)
), numbered AS (
    SELECT *, CAST(row_number() OVER w AS INTEGER) AS version_number,
           make_timestamp(last_commit_timestamp * 1000 + src_version) AS valid_from_ts
    FROM rows_ WINDOW w AS (PARTITION BY entity, natural_key ORDER BY last_commit_timestamp, sequence_number, src_version, filename)
)
SELECT entity, natural_key, version_number, valid_from_ts AS valid_from,
       coalesce(lead(valid_from_ts) OVER w - INTERVAL 1 MICROSECOND, TIMESTAMP '9999-09-09 09:09:08.999999') AS valid_to,
       lead(valid_from_ts) OVER w IS NULL AS is_current, last_change_type = 'd' AS is_deleted
FROM numbered WINDOW w AS (PARTITION BY entity, natural_key ORDER BY version_number)
