-- Key and JSON type occurrences in the check document columns: top-level keys of info and balance,
-- element keys of items and payments; unusable texts under key '' as 'unchanged' or 'invalid'.
WITH usable AS (
    SELECT DISTINCT * FROM check_changes WHERE NOT coalesce(truncated, false)
), texts AS (
    SELECT 'info' AS column_name, info AS t, 'object' AS shape FROM usable
    UNION ALL SELECT 'balance', balance, 'object' FROM usable
    UNION ALL SELECT 'items', items, 'array' FROM usable
    UNION ALL SELECT 'payments', payments, 'array' FROM usable
), checked AS (
    SELECT *, CASE WHEN t IS NULL OR NOT json_valid(t) THEN false
                   WHEN shape = 'object' THEN json_type(t) = 'OBJECT'
                   ELSE json_type(t) = 'ARRAY'
                        AND coalesce(list_bool_and(list_transform(json_extract(t, '$[*]'),
                                                                  lambda x: json_type(x) IN ('OBJECT', 'NULL'))), true)
              END AS ok
    FROM texts
), objects AS (
    SELECT column_name, t AS o FROM checked WHERE ok AND shape = 'object'
    UNION ALL
    SELECT c.column_name, e.value FROM checked c, json_each(c.t) e
    WHERE c.ok AND c.shape = 'array' AND json_type(e.value) = 'OBJECT'
), pairs AS (
    SELECT column_name, k.key AS json_key,
           CASE json_type(k.value) WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
                                   WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type
    FROM objects, json_each(o) k
    UNION ALL
    SELECT column_name, '', CASE WHEN t = '__value_not_modified__' THEN 'unchanged' ELSE 'invalid' END
    FROM checked WHERE NOT ok
)
SELECT column_name, json_key, json_type, count(*) AS occurrences FROM pairs GROUP BY ALL
