-- Validity interval of each exported asset version.
WITH a AS (SELECT DISTINCT * FROM asset WHERE asset_id IS NOT NULL),
v AS (SELECT *, lead(updated_ts) OVER (PARTITION BY asset_id ORDER BY updated_ts) AS valid_to FROM a)
SELECT asset_id, asset_name, asset_type, operational_status, site_id, updated_ts AS valid_from, valid_to,
       valid_to IS NULL AS is_current
FROM v
