-- Distinct employees and labor cost per location and period; today = 2026-03-31.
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
           DATE '1970-01-01' + s.fiscal_date AS fiscal_date, CAST(s.pay_rate / 1000000 AS DECIMAL(18,6)) AS pay_rate, s.pay_rate AS rate_micros,
           (epoch_us(coalesce(s.clock_out, TIMESTAMPTZ '2026-04-01 00:00:00+00')) - epoch_us(s.clock_in)) // 1000000
               - CAST(coalesce(b.s, 0) AS BIGINT) AS worked_seconds
    FROM shifts s LEFT JOIN break_time b ON b.shift_id = s.id
), loc AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_commit_timestamp DESC, sequence_number DESC, src_version DESC, filename DESC) AS n
                   FROM location_changes WHERE NOT coalesce(truncated, false)) WHERE n = 1
), org AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_commit_timestamp DESC, sequence_number DESC, src_version DESC, filename DESC) AS n
                   FROM organization_changes WHERE NOT coalesce(truncated, false)) WHERE n = 1
),
w AS (
    SELECT worked.*, coalesce(o.start_of_payroll_week, 0) AS off FROM worked
    LEFT JOIN loc l ON l.id = worked.location_id LEFT JOIN org o ON o.id = l.organization_id
), periods AS (
    SELECT *, 'today' AS period FROM w WHERE fiscal_date = DATE '2026-03-31'
    UNION ALL SELECT *, 'yesterday' FROM w WHERE fiscal_date = DATE '2026-03-30'
    UNION ALL SELECT *, 'this_week' FROM w
      WHERE fiscal_date <= DATE '2026-03-31'
        AND fiscal_date >= DATE '2026-03-31' - CAST(((dayofweek(DATE '2026-03-31') - off) % 7 + 7) % 7 AS INTEGER)
    UNION ALL SELECT *, 'this_month' FROM w WHERE fiscal_date BETWEEN DATE '2026-03-01' AND DATE '2026-03-31'
)
SELECT location_id, period, count(DISTINCT employee_id) AS employees,
       -- exact rounding, half away from zero, of sum(rate x seconds) / 3600 on the stored millionths
       CAST(sign(sum(CAST(rate_micros AS HUGEINT) * worked_seconds))
            * ((2 * abs(sum(CAST(rate_micros AS HUGEINT) * worked_seconds)) * 100 + 3600000000) // 7200000000) / 100.0
            AS DECIMAL(18,2)) AS cost
FROM periods GROUP BY ALL
