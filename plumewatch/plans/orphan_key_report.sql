-- Readings per asset or site key that is NULL or matches no dimension row.
SELECT 'asset' AS kind, asset_id AS key_value, count(*) AS readings FROM emission_readings r
WHERE asset_id IS NULL OR NOT EXISTS (SELECT 1 FROM asset a WHERE a.asset_id = r.asset_id) GROUP BY asset_id
UNION ALL
SELECT 'site', site_id, count(*) FROM emission_readings r
WHERE site_id IS NULL OR NOT EXISTS (SELECT 1 FROM site_info s WHERE s.site_id = r.site_id) GROUP BY site_id
