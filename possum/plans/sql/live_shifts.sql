-- Shifts of the newest fiscal day from the latest raw rows; open ends run to the next day's noon.
WITH rows_ AS (SELECT * FROM shift_changes WHERE NOT coalesce(truncated, false)),
day AS (SELECT max(DATE '1970-01-01' + fiscal_date) AS d FROM rows_),
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_commit_timestamp DESC, sequence_number DESC, src_version DESC, filename DESC) AS n FROM rows_) WHERE n = 1),
as_of_instant AS (SELECT CAST(d + 1 AS TIMESTAMP) + INTERVAL 12 HOUR AS t FROM day),
breaks AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_commit_timestamp DESC, sequence_number DESC, src_version DESC, filename DESC) AS n
                   FROM break_changes WHERE NOT coalesce(truncated, false))
    WHERE n = 1 AND NOT coalesce(archived, false) AND last_change_type <> 'd'
), bt AS (
    SELECT shift_id, sum((epoch_us(coalesce(end_at, (SELECT timezone('UTC', t) FROM as_of_instant))) - epoch_us(begin_at)) // 1000000) AS s
    FROM breaks GROUP BY shift_id
)
SELECT c.id AS shift_id, c.employee_id, c.location_id, c.job_position_id, c.clock_in, c.clock_out IS NULL AS is_open,
       (epoch_us(coalesce(c.clock_out, (SELECT timezone('UTC', t) FROM as_of_instant))) - epoch_us(c.clock_in)) // 1000000
           - coalesce(b.s, 0) AS worked_seconds
FROM cur c LEFT JOIN bt b ON b.shift_id = c.id
WHERE DATE '1970-01-01' + c.fiscal_date = (SELECT d FROM day) AND NOT coalesce(c.archived, false)
