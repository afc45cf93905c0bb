-- Card settlement batches per location from current card transactions.
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_commit_timestamp DESC, sequence_number DESC,
                                                            src_version DESC, filename DESC) AS newest
        FROM card_txn_changes WHERE NOT coalesce(truncated, false) AND last_change_type <> 'd')
    WHERE newest = 1
)
SELECT location_id,
       (20000000 + CAST(substr(batch_number, 1, 6) AS BIGINT)) * 10000 + CAST(substr(batch_number, 7) AS BIGINT) AS batch_id,
       min(try_strptime('20' || substr(batch_number, 1, 6), '%Y%m%d')::DATE) AS fiscal_date,
       count(*) AS transactions,
       CAST(coalesce(sum(CASE WHEN status = 'Success' AND command IN ('Capture', 'GoodFaith', 'StoreAndForward')
                              THEN total END), 0) / 1000000 AS DECIMAL(18,6)) AS success_total,
       CAST(coalesce(sum(CASE WHEN status = 'Success' AND command = 'Refund' THEN total END), 0) / 1000000
            AS DECIMAL(18,6)) AS refund_total
FROM cur GROUP BY ALL
