-- Labor cost per location and job position from the legacy overtime split.
WITH cur AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_commit_timestamp DESC, sequence_number DESC,
                                                                    src_version DESC, filename DESC) AS n
                   FROM shift_changes WHERE NOT coalesce(truncated, false) AND last_change_type <> 'd')
    WHERE n = 1 AND NOT coalesce(archived, false) AND clock_in < TIMESTAMPTZ '2026-04-01 00:00:00+00'
), brk AS (
    SELECT shift_id, sum((epoch_us(coalesce(end_at, TIMESTAMPTZ '2026-04-01 00:00:00+00')) - epoch_us(begin_at)) // 1000000) AS s
    FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_commit_timestamp DESC, sequence_number DESC,
                                                             src_version DESC, filename DESC) AS n
          FROM break_changes WHERE NOT coalesce(truncated, false))
    WHERE n = 1 AND NOT coalesce(archived, false) AND last_change_type <> 'd'
    GROUP BY shift_id
), rules AS (
    SELECT location_id, job_position_id, max(hours_per_day) * 3600 AS daily, max(hours_per_week) * 3600 AS weekly
    FROM (SELECT *, row_number() OVER (PARTITION BY id, job_position_id ORDER BY last_commit_timestamp DESC,
                                       sequence_number DESC, src_version DESC, filename DESC) AS n
          FROM overtime_rule_changes WHERE NOT coalesce(truncated, false))
    WHERE n = 1 AND is_active GROUP BY ALL
), loc AS (
    SELECT id AS location_id, organization_id FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_commit_timestamp DESC, sequence_number DESC,
                                                        src_version DESC, filename DESC) AS n
        FROM location_changes WHERE NOT coalesce(truncated, false)) WHERE n = 1
), org AS (
    SELECT id AS organization_id, start_of_payroll_week FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_commit_timestamp DESC, sequence_number DESC,
                                                        src_version DESC, filename DESC) AS n
        FROM organization_changes WHERE NOT coalesce(truncated, false)) WHERE n = 1
), jp AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_commit_timestamp DESC, sequence_number DESC, src_version DESC, filename DESC) AS n
                   FROM job_position_changes WHERE NOT coalesce(truncated, false)) WHERE n = 1
), worked AS (
    SELECT s.id AS shift_id, coalesce(s.employee_id, -1) AS employee_id, s.location_id, s.job_position_id,
           s.pay_rate AS rate_micros,
           DATE '1970-01-01' + s.fiscal_date AS fiscal_date,
           (epoch_us(coalesce(s.clock_out, TIMESTAMPTZ '2026-04-01 00:00:00+00')) - epoch_us(s.clock_in)) // 1000000
               - coalesce(b.s, 0) AS worked,
           nullif(r.daily, 0) AS daily, nullif(r.weekly, 0) AS weekly,
           coalesce(o.start_of_payroll_week, 0) AS offset_days
    FROM cur s LEFT JOIN brk b ON b.shift_id = s.id
    LEFT JOIN rules r ON r.location_id = s.location_id AND r.job_position_id = s.job_position_id
    LEFT JOIN loc l ON l.location_id = s.location_id LEFT JOIN org o ON o.organization_id = l.organization_id
), weeks AS (
    SELECT *, fiscal_date - CAST(((dayofweek(fiscal_date) - offset_days) % 7 + 7) % 7 AS INTEGER) AS week_start,
           CASE WHEN daily IS NULL THEN worked ELSE least(worked, daily) END AS capped
    FROM worked
), runs AS (
    SELECT *, sum(capped) OVER (PARTITION BY location_id, employee_id, week_start ORDER BY shift_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
    FROM weeks
), split AS (
    SELECT *, CASE WHEN weekly IS NOT NULL AND run > weekly
                   THEN CASE WHEN run - capped > weekly THEN capped ELSE run - weekly END
                   ELSE worked - capped END AS ot
    FROM runs
)
SELECT split.location_id, split.job_position_id, coalesce(jp.name, 'None') AS job_name,
       coalesce(jp.category_name, 'None') AS job_category, count(*) AS shifts,
       sum((capped - ot) / 3600.0) AS regular_hours, sum(ot / 3600.0) AS overtime_hours,
       -- per shift: (regular + 1.5 x overtime) x rate / 3600, half away from zero to cents, on the stored millionths
       CAST(sum(sign(CAST(rate_micros AS HUGEINT) * (2 * (capped - ot) + 3 * ot))
                * ((2 * abs(CAST(rate_micros AS HUGEINT) * (2 * (capped - ot) + 3 * ot)) * 100 + 7200000000) // 14400000000))
            / 100.0 AS DECIMAL(18,2)) AS cost
FROM split LEFT JOIN jp ON jp.id = split.job_position_id
GROUP BY ALL
