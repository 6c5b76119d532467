-- Dimension keys on two or more rows, with row and distinct-row counts.
SELECT 'asset' AS dimension, asset_id AS key_value, count(*) AS rows, count(DISTINCT a) AS distinct_rows
FROM asset a WHERE asset_id IS NOT NULL GROUP BY asset_id HAVING count(*) >= 2
UNION ALL
SELECT 'site', site_id, count(*), count(DISTINCT s) FROM site_info s WHERE site_id IS NOT NULL
GROUP BY site_id HAVING count(*) >= 2
