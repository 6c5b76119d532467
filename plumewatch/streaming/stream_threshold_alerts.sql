-- Every reading with methane above 60 (NaN never alerts).
SELECT emission_id, asset_id, "timestamp", methane_level, received_ts FROM emission_readings
WHERE methane_level > 60 AND NOT isnan(methane_level)
