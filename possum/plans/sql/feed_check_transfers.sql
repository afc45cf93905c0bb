-- Moves between revenue centers from each closed check's version history.
WITH usable AS (
    SELECT DISTINCT * FROM check_changes
    WHERE NOT coalesce(truncated, false) AND last_change_type <> 'd' AND json_valid(info)
), checks AS (
    SELECT * FROM (
        SELECT *, id AS check_id,
               row_number() OVER (PARTITION BY id ORDER BY last_commit_timestamp DESC, sequence_number DESC, src_version DESC, filename DESC) AS newest,
               max(try_cast(json_extract_string(info, '$.fiscalDate') AS DATE)) OVER (PARTITION BY id) AS fiscal_date
        FROM usable) WHERE newest = 1
), closed AS (
    SELECT * FROM checks WHERE status = 'Closed' AND NOT coalesce(is_training, false)
),
v AS (
    SELECT id AS check_id, try_cast(json_extract_string(info, '$.revenueCenterId') AS BIGINT) AS rc, updated_at,
           row_number() OVER (PARTITION BY id ORDER BY last_commit_timestamp, sequence_number, src_version, filename) AS pos
    FROM usable
), w AS (
    SELECT *, lag(rc) OVER (PARTITION BY check_id ORDER BY pos) AS prev,
           first_value(rc) OVER (PARTITION BY check_id ORDER BY pos) AS first_rc
    FROM v
), firsts AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY check_id, rc ORDER BY pos) AS n
                   FROM w WHERE rc IS DISTINCT FROM first_rc) WHERE n = 1
)
SELECT f.check_id, f.rc AS to_revenue_center_id, f.prev AS from_revenue_center_id, f.updated_at AS transferred_at,
       k.location_id, k.fiscal_date
FROM firsts f JOIN closed k USING (check_id)
