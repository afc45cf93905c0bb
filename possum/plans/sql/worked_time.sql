-- Worked seconds per current, unarchived shift clocked in before 2026-04-01:
-- shift time minus its current, unarchived, undeleted breaks; open ends run to that instant.
WITH shifts AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_commit_timestamp DESC, sequence_number DESC,
                                                            src_version DESC, filename DESC) AS newest
        FROM shift_changes WHERE NOT coalesce(truncated, false) AND last_change_type <> 'd')
    WHERE newest = 1 AND NOT coalesce(archived, false) AND clock_in < TIMESTAMPTZ '2026-04-01 00:00:00+00'
), breaks AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_commit_timestamp DESC, sequence_number DESC,
                                                            src_version DESC, filename DESC) AS newest
        FROM break_changes WHERE NOT coalesce(truncated, false))
    WHERE newest = 1 AND NOT coalesce(archived, false) AND last_change_type <> 'd'
), break_time AS (
    SELECT shift_id,
           sum((epoch_us(coalesce(end_at, TIMESTAMPTZ '2026-04-01 00:00:00+00')) - epoch_us(begin_at)) // 1000000) AS s
    FROM breaks GROUP BY shift_id
)
SELECT s.id AS shift_id, coalesce(s.employee_id, -1) AS employee_id, s.location_id, s.job_position_id,
       DATE '1970-01-01' + s.fiscal_date AS fiscal_date,
       (epoch_us(coalesce(s.clock_out, TIMESTAMPTZ '2026-04-01 00:00:00+00')) - epoch_us(s.clock_in)) // 1000000 AS shift_seconds,
       CAST(coalesce(b.s, 0) AS BIGINT) AS break_seconds,
       (epoch_us(coalesce(s.clock_out, TIMESTAMPTZ '2026-04-01 00:00:00+00')) - epoch_us(s.clock_in)) // 1000000
           - CAST(coalesce(b.s, 0) AS BIGINT) AS worked_seconds,
       s.clock_out IS NULL AS is_open
FROM shifts s LEFT JOIN break_time b ON b.shift_id = s.id
