-- Current image per shift (delete rows ignored, replays once) with derived fields.
WITH usable AS (
    SELECT DISTINCT * FROM shift_changes
    WHERE NOT coalesce(truncated, false) AND last_change_type <> 'd'
), ordered AS (
    SELECT *,
           row_number() OVER (PARTITION BY id ORDER BY last_commit_timestamp DESC, sequence_number DESC,
                                                      src_version DESC, filename DESC) AS newest,
           count(*) OVER (PARTITION BY id) AS version_count,
           string_split(trim(time_range, '[)'), ',') AS bounds
    FROM usable
)
SELECT id AS shift_id, coalesce(employee_id, -1) AS employee_id, location_id, job_position_id,
       clock_in, clock_out, clock_out IS NOT NULL AS is_complete,
       DATE '1970-01-01' + fiscal_date AS fiscal_date,
       try_cast(nullif(trim(bounds[1]), '') AS TIMESTAMPTZ) AS range_start,
       try_cast(nullif(trim(bounds[2]), '') AS TIMESTAMPTZ) AS range_end,
       CAST(pay_rate / 1000000 AS DECIMAL(18,6)) AS pay_rate,
       (epoch_us(clock_out) - epoch_us(clock_in)) // 1000000 AS shift_seconds,
       archived, was_system_clockout, version_count AS versions
FROM ordered
WHERE newest = 1
