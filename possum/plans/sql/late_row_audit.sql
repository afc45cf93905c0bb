-- Usable rows landing at or below the highest sequence number loaded on earlier days.
WITH rows_ AS (
    SELECT 'check_changes' AS table_name, id, sequence_number, CAST(load_timestamp AS DATE) AS load_date
    FROM check_changes WHERE NOT coalesce(truncated, false)
    UNION ALL
    SELECT 'shift_changes', id, sequence_number, CAST(load_timestamp AS DATE)
    FROM shift_changes WHERE NOT coalesce(truncated, false)
    UNION ALL
    SELECT 'card_txn_changes', id, sequence_number, CAST(load_timestamp AS DATE)
    FROM card_txn_changes WHERE NOT coalesce(truncated, false)
), days AS (
    SELECT table_name, load_date, max(sequence_number) AS day_max FROM rows_ GROUP BY ALL
), marks AS (
    SELECT table_name, load_date,
           coalesce(max(day_max) OVER (PARTITION BY table_name ORDER BY load_date
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS mark
    FROM days
)
SELECT r.table_name, r.load_date, count(*) AS lost_rows, count(DISTINCT r.id) AS distinct_keys
FROM rows_ r JOIN marks m USING (table_name, load_date)
WHERE r.sequence_number <= m.mark
GROUP BY ALL
