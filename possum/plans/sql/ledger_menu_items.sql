-- Distinct menu items with a report category, commas made apostrophes.
WITH menu AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_commit_timestamp DESC, sequence_number DESC, src_version DESC, filename DESC) AS n
                   FROM menu_item_changes WHERE NOT coalesce(truncated, false)) WHERE n = 1
)
SELECT DISTINCT coalesce(replace(CAST(menu_item_name_id AS VARCHAR), ',', ''''), 'None') AS item_number,
       coalesce(replace(trim(name), ',', ''''), 'None') AS item_name,
       coalesce(replace(cogs_category_name, ',', ''''), 'None') AS category
FROM menu WHERE report_category_id IS NOT NULL
