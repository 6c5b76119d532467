-- Silver readings: typed, gap-filled, status defaulted, stamped and scored.
WITH filled AS (
    SELECT emission_id, asset_id, site_id, "timestamp",
           COALESCE(methane_level, AVG(methane_level) OVER w) AS methane_level,
           COALESCE(co2_level, AVG(co2_level) OVER w) AS co2_level,
           COALESCE(nox_level, AVG(nox_level) OVER w) AS nox_level,
           COALESCE(temperature, AVG(temperature) OVER w) AS temperature,
           COALESCE(pressure, AVG(pressure) OVER w) AS pressure,
           COALESCE(flow_rate, AVG(flow_rate) OVER w) AS flow_rate,
           COALESCE(alert_status, 'UNKNOWN') AS alert_status
    FROM emission_readings
    WINDOW w AS (PARTITION BY asset_id
                 ORDER BY "timestamp" ASC NULLS FIRST, emission_id ASC NULLS FIRST, received_ts ASC NULLS FIRST
                 ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
)
SELECT *, current_timestamp AS processed_timestamp,
       CASE alert_status WHEN 'NORMAL' THEN 1.0 WHEN 'WARNING' THEN 0.7 WHEN 'CRITICAL' THEN 0.3 ELSE 0.5 END::DOUBLE
           AS data_quality_score
FROM filled
