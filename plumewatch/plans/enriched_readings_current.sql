-- Current readings with current asset and site attributes, one row per reading.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY emission_id ORDER BY received_ts DESC) AS rn
        FROM emission_readings WHERE emission_id IS NOT NULL) WHERE rn = 1
), a AS (
    SELECT * FROM asset WHERE asset_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY updated_ts DESC) = 1
)
SELECT c.emission_id, c.asset_id, c.site_id, c."timestamp", c.methane_level, c.alert_status,
       a.asset_name, a.asset_type, a.operational_status, s.site_name, s.site_type, s.location
FROM cur c LEFT JOIN a ON c.asset_id = a.asset_id LEFT JOIN site_info s ON c.site_id = s.site_id
