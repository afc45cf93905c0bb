-- Card commands by outcome and brand per location and fiscal day.
WITH cur AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_commit_timestamp DESC, sequence_number DESC, src_version DESC, filename DESC) AS n
                   FROM (SELECT * FROM card_txn_changes WHERE last_change_type <> 'd') WHERE NOT coalesce(truncated, false)) WHERE n = 1
)
SELECT location_id, try_strptime('20' || substr(batch_number, 1, 6), '%Y%m%d')::DATE AS fiscal_date, command, status,
       coalesce(upper(trim(card_type)), 'NONE') AS card_type, count(*) AS transactions,
       CAST(sum(total) / 1000000 AS DECIMAL(18,6)) AS total, CAST(sum(tip) / 1000000 AS DECIMAL(18,6)) AS tip
FROM cur
WHERE command IN ('Capture', 'Refund', 'Void', 'GoodFaith', 'StoreAndForward') AND status IN ('Success', 'Declined')
GROUP BY ALL
