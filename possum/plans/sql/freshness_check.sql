-- Newest fiscal date of current checks and shifts against the day before 2026-04-01.
WITH checks AS (
    SELECT max(try_cast(json_extract_string(info, '$.fiscalDate') AS DATE)) AS d
    FROM check_changes WHERE NOT coalesce(truncated, false) AND last_change_type <> 'd'
), shifts AS (
    SELECT DATE '1970-01-01' + fiscal_date AS d FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_commit_timestamp DESC, sequence_number DESC,
                                                            src_version DESC, filename DESC) AS newest
        FROM shift_changes WHERE NOT coalesce(truncated, false) AND last_change_type <> 'd')
    WHERE newest = 1
)
SELECT 'checks' AS table_name, d AS newest_fiscal_date, DATE '2026-03-31' AS expected,
       coalesce(d = DATE '2026-03-31', false) AS passed FROM checks
UNION ALL
SELECT 'shifts', max(d), DATE '2026-03-31', coalesce(max(d) = DATE '2026-03-31', false) FROM shifts
