-- Shifts from 2025-12-31 to 2026-04-01 with local clock-in hour.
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
    SELECT shift_id, sum((epoch_us(coalesce(end_at, TIMESTAMPTZ '2026-04-01 00:00:00+00')) - epoch_us(begin_at)) // 1000000) AS s
    FROM breaks GROUP BY shift_id
), worked AS (
    SELECT s.id AS shift_id, coalesce(s.employee_id, -1) AS employee_id, s.location_id, s.job_position_id, s.clock_in,
           DATE '1970-01-01' + s.fiscal_date AS fiscal_date, CAST(s.pay_rate / 1000000 AS DECIMAL(18,6)) AS pay_rate,
           (epoch_us(coalesce(s.clock_out, TIMESTAMPTZ '2026-04-01 00:00:00+00')) - epoch_us(s.clock_in)) // 1000000
               - CAST(coalesce(b.s, 0) AS BIGINT) AS worked_seconds
    FROM shifts s LEFT JOIN break_time b ON b.shift_id = s.id
), loc AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_commit_timestamp DESC, sequence_number DESC, src_version DESC, filename DESC) AS n
                   FROM location_changes WHERE NOT coalesce(truncated, false)) WHERE n = 1
)
SELECT w.shift_id, w.location_id, w.employee_id, w.fiscal_date, w.pay_rate,
       CAST(hour(timezone(l.tz_name, w.clock_in)) AS INTEGER) AS clock_in_hour, w.worked_seconds, true AS in_range
FROM worked w LEFT JOIN loc l ON l.id = w.location_id
WHERE w.fiscal_date BETWEEN DATE '2025-12-31' AND DATE '2026-04-01'
