-- Raw readings on the typed eleven-column silver layout.
SELECT emission_id::BIGINT AS emission_id, asset_id::BIGINT AS asset_id, site_id::BIGINT AS site_id,
       "timestamp", methane_level::DOUBLE AS methane_level, co2_level::DOUBLE AS co2_level,
       nox_level::DOUBLE AS nox_level, temperature::DOUBLE AS temperature, pressure::DOUBLE AS pressure,
       flow_rate::DOUBLE AS flow_rate, alert_status
FROM emission_readings
