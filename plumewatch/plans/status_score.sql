-- Status defaulted to UNKNOWN and scored by exact text.
SELECT emission_id, received_ts, COALESCE(alert_status, 'UNKNOWN') AS alert_status,
       CASE COALESCE(alert_status, 'UNKNOWN') WHEN 'NORMAL' THEN 1.0 WHEN 'WARNING' THEN 0.7
            WHEN 'CRITICAL' THEN 0.3 ELSE 0.5 END::DOUBLE AS data_quality_score
FROM emission_readings
