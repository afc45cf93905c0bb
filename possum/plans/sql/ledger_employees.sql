-- Employees with a current, unarchived shift.
WITH sh AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_commit_timestamp DESC, sequence_number DESC, src_version DESC, filename DESC) AS n
                   FROM (SELECT * FROM shift_changes WHERE last_change_type <> 'd') WHERE NOT coalesce(truncated, false)) WHERE n = 1
), emp AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_commit_timestamp DESC, sequence_number DESC, src_version DESC, filename DESC) AS n
                   FROM employee_changes WHERE NOT coalesce(truncated, false)) WHERE n = 1
)
SELECT id AS employee_id, trim(first_name) AS first_name, trim(last_name) AS last_name, location_id, job_position_id, is_active
FROM emp WHERE id IN (SELECT coalesce(employee_id, -1) FROM sh WHERE NOT coalesce(archived, false))
