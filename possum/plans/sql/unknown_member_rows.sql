-- The -1 member each dimension gets (none of the sources carries one).
SELECT * FROM (VALUES ('organization', -1, 'None', true, TIMESTAMP '1900-01-01'),
                      ('location', -1, 'None', true, TIMESTAMP '1900-01-01'),
                      ('job_position', -1, 'None', true, TIMESTAMP '1900-01-01'),
                      ('menu_item', -1, 'None', true, TIMESTAMP '1900-01-01'),
                      ('employee', -1, 'None', true, TIMESTAMP '1900-01-01'))
    AS t(dimension, natural_key, name, is_current, valid_from)
WHERE NOT EXISTS (SELECT 1 FROM organization_changes WHERE id = -1)
