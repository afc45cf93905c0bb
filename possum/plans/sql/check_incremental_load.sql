-- Two loads split at the median load time: the second keeps only rows above the
-- first load's high-water mark; per check, versions kept, current row and lost rows.
WITH usable AS (SELECT DISTINCT * FROM check_changes WHERE NOT coalesce(truncated, false)),
cut AS (SELECT make_timestamp(CAST(ceil(quantile_cont(epoch_us(load_timestamp), 0.5)) AS BIGINT)) AS t FROM check_changes),
run1 AS (SELECT u.* FROM usable u, cut WHERE u.load_timestamp < cut.t),
mark AS (SELECT coalesce(max(sequence_number), 0) AS m FROM run1),
run2 AS (SELECT u.* FROM usable u, cut, mark WHERE u.load_timestamp >= cut.t AND u.sequence_number > mark.m),
loaded AS (SELECT DISTINCT * FROM (SELECT * FROM run1 UNION ALL SELECT * FROM run2)),
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_commit_timestamp DESC, sequence_number DESC, src_version DESC, filename DESC) AS n FROM loaded) WHERE n = 1),
lost AS (SELECT u.id, count(DISTINCT (u.sequence_number, u.src_version)) AS lost_rows
         FROM usable u, cut, mark WHERE u.load_timestamp >= cut.t AND u.sequence_number <= mark.m GROUP BY u.id)
SELECT c.id AS check_id, v.versions_loaded, c.sequence_number AS current_sequence_number, c.status AS current_status,
       coalesce(l.lost_rows, 0) AS lost_rows
FROM cur c
JOIN (SELECT id, count(DISTINCT (sequence_number, src_version)) AS versions_loaded FROM loaded GROUP BY id) v USING (id)
LEFT JOIN lost l USING (id)
