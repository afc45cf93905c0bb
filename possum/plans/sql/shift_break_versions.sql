-- Current image per break; a current delete row marks it deleted.
WITH usable AS (
    SELECT DISTINCT * FROM break_changes WHERE NOT coalesce(truncated, false)
), ordered AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_commit_timestamp DESC, sequence_number DESC,
                                                        src_version DESC, filename DESC) AS newest
    FROM usable
)
SELECT id AS break_id, shift_id, begin_at, end_at, end_at IS NOT NULL AS is_complete,
       (epoch_us(end_at) - epoch_us(begin_at)) // 1000000 AS break_seconds,
       archived, last_change_type = 'd' AS is_deleted
FROM ordered
WHERE newest = 1
