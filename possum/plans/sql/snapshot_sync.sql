-- Menu items now against the snapshot loaded before 2025-07-01.
WITH usable AS (SELECT * FROM menu_item_changes WHERE NOT coalesce(truncated, false)),
old AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_commit_timestamp DESC, sequence_number DESC, src_version DESC, filename DESC) AS n
                       FROM usable WHERE load_timestamp < TIMESTAMP '2025-07-01') WHERE n = 1),
new AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_commit_timestamp DESC, sequence_number DESC, src_version DESC, filename DESC) AS n
                       FROM usable) WHERE n = 1)
SELECT n.id,
       CASE WHEN o.id IS NULL THEN 'new'
            WHEN upper(trim(n.name)) IS NOT DISTINCT FROM upper(trim(o.name)) AND n.price IS NOT DISTINCT FROM o.price
                 AND n.report_category_id IS NOT DISTINCT FROM o.report_category_id
                 AND n.is_active IS NOT DISTINCT FROM o.is_active THEN 'unchanged'
            ELSE 'changed' END AS state
FROM new n LEFT JOIN old o USING (id)
