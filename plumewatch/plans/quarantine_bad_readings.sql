-- Raw rows breaking basic validity rules, with the broken rule names.
WITH r AS (
    SELECT *, concat_ws(',',
        CASE WHEN emission_id IS NULL THEN 'missing_id' END,
        CASE WHEN asset_id IS NULL THEN 'missing_asset' END,
        CASE WHEN "timestamp" IS NULL THEN 'missing_time' END,
        CASE WHEN methane_level IS NOT NULL AND (isnan(methane_level) OR methane_level < 0 OR methane_level > 100)
             THEN 'methane_range' END,
        CASE WHEN pressure IS NOT NULL AND (isnan(pressure) OR pressure < 0 OR pressure > 1000) THEN 'pressure_range' END,
        CASE WHEN alert_status IS NOT NULL AND alert_status NOT IN ('NORMAL', 'WARNING', 'CRITICAL', 'UNKNOWN')
             THEN 'status_domain' END) AS reasons
    FROM emission_readings
)
SELECT * FROM r WHERE reasons <> ''
