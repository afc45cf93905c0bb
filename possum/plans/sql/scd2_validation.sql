-- Version-range faults of a shift history built with tie-sharing ranks over every usable row (replays kept).
WITH rows_ AS (
    SELECT id AS shift_id, last_commit_timestamp, sequence_number, src_version, filename, load_timestamp
    FROM shift_changes WHERE NOT coalesce(truncated, false)
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY shift_id ORDER BY last_commit_timestamp, sequence_number, src_version, filename) AS rk,
           make_timestamp(last_commit_timestamp * 1000 + src_version) AS valid_from
    FROM rows_
), starts AS (
    SELECT shift_id, rk, min(valid_from) AS s FROM ranked GROUP BY ALL
), nxt AS (
    SELECT shift_id, rk, lead(s) OVER (PARTITION BY shift_id ORDER BY rk) AS next_start FROM starts
), built AS (
    SELECT r.*, coalesce(n.next_start - INTERVAL 1 MICROSECOND, TIMESTAMP '9999-09-09 09:09:08.999999') AS valid_to,
           r.rk = max(r.rk) OVER (PARTITION BY r.shift_id) AS is_current
    FROM ranked r JOIN nxt n USING (shift_id, rk)
), flagged AS (
    SELECT shift_id,
           CAST(row_number() OVER w AS INTEGER) AS row_number,
           coalesce(valid_from <> lag(valid_to) OVER w + INTERVAL 1 MICROSECOND, false) AS overlap_or_gap,
           is_current <> (valid_to = TIMESTAMP '9999-09-09 09:09:08.999999') AS current_mismatch,
           sum(CAST(is_current AS INTEGER)) OVER (PARTITION BY shift_id) > 1 AS several_current,
           is_current <> (valid_from = max(valid_from) OVER (PARTITION BY shift_id)) AS current_not_latest,
           NOT bool_or(is_current) OVER (PARTITION BY shift_id) AS no_current,
           sum(CAST(valid_to = TIMESTAMP '9999-09-09 09:09:08.999999' AS INTEGER)) OVER (PARTITION BY shift_id) > 1 AS several_open
    FROM built
    WINDOW w AS (PARTITION BY shift_id ORDER BY last_commit_timestamp, sequence_number, src_version, filename, load_timestamp)
)
SELECT * FROM flagged
WHERE overlap_or_gap OR current_mismatch OR several_current OR current_not_latest OR no_current OR several_open
