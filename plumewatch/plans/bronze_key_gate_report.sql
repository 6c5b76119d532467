-- Required-key violations per gated feed.
SELECT 'valid_asset_ids' AS rule, 'asset' AS feed, count(*) AS rows,
       count(*) FILTER (WHERE asset_id IS NULL) AS violations, count(*) FILTER (WHERE asset_id IS NULL) = 0 AS passed
FROM asset
UNION ALL SELECT 'valid_shift_ids', 'shift_schedule', count(*), count(*) FILTER (WHERE shift_id IS NULL OR site_id IS NULL),
       count(*) FILTER (WHERE shift_id IS NULL OR site_id IS NULL) = 0 FROM shift_schedule
UNION ALL SELECT 'valid_weather_site_id', 'daily_weather', count(*), count(*) FILTER (WHERE site_id IS NULL),
       count(*) FILTER (WHERE site_id IS NULL) = 0 FROM daily_weather
UNION ALL SELECT 'valid_maintenance_ids', 'maintenance_record', count(*),
       count(*) FILTER (WHERE maintenance_id IS NULL OR asset_id IS NULL),
       count(*) FILTER (WHERE maintenance_id IS NULL OR asset_id IS NULL) = 0 FROM maintenance_record
UNION ALL SELECT 'valid_config_ids', 'asset_config_changes', count(*),
       count(*) FILTER (WHERE config_id IS NULL OR asset_id IS NULL),
       count(*) FILTER (WHERE config_id IS NULL OR asset_id IS NULL) = 0 FROM asset_config_changes
UNION ALL SELECT 'valid_valve_ids', 'valve_compliance_changes', count(*),
       count(*) FILTER (WHERE valve_id IS NULL OR asset_id IS NULL),
       count(*) FILTER (WHERE valve_id IS NULL OR asset_id IS NULL) = 0 FROM valve_compliance_changes
UNION ALL SELECT 'valid_alert_ids', 'alert_history', count(*), count(*) FILTER (WHERE alert_id IS NULL OR asset_id IS NULL),
       count(*) FILTER (WHERE alert_id IS NULL OR asset_id IS NULL) = 0 FROM alert_history
UNION ALL SELECT 'valid_production_ids', 'gas_production', count(*),
       count(*) FILTER (WHERE production_id IS NULL OR site_id IS NULL),
       count(*) FILTER (WHERE production_id IS NULL OR site_id IS NULL) = 0 FROM gas_production
UNION ALL SELECT 'valid_calibration_ids', 'calibration_records', count(*),
       count(*) FILTER (WHERE calibration_id IS NULL OR asset_id IS NULL),
       count(*) FILTER (WHERE calibration_id IS NULL OR asset_id IS NULL) = 0 FROM calibration_records
UNION ALL SELECT 'valid_regulation_ids', 'compliance_regulations', count(*), count(*) FILTER (WHERE regulation_id IS NULL),
       count(*) FILTER (WHERE regulation_id IS NULL) = 0 FROM compliance_regulations
