-- Non-training job positions used by a current, unarchived shift.
WITH sh AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_commit_timestamp DESC, sequence_number DESC, src_version DESC, filename DESC) AS n
                   FROM (SELECT * FROM shift_changes WHERE last_change_type <> 'd') WHERE NOT coalesce(truncated, false)) WHERE n = 1
), jp AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_commit_timestamp DESC, sequence_number DESC, src_version DESC, filename DESC) AS n
                   FROM job_position_changes WHERE NOT coalesce(truncated, false)) WHERE n = 1
)
SELECT id AS job_position_id, name, category_name, pay_rate_basis, CAST(default_rate / 1000000 AS DECIMAL(18,6)) AS default_rate
FROM jp WHERE NOT coalesce(is_training, false)
  AND id IN (SELECT job_position_id FROM sh WHERE NOT coalesce(archived, false))
