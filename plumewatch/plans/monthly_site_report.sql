-- Monthly per-site report over silver readings joined to every asset row and site row.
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
), enriched AS (
    SELECT f.*, s.site_name, s.site_type, s.location,
           CASE f.alert_status WHEN 'NORMAL' THEN 1.0 WHEN 'WARNING' THEN 0.7 WHEN 'CRITICAL' THEN 0.3 ELSE 0.5 END::DOUBLE
               AS data_quality_score
    FROM filled f
    LEFT JOIN asset a ON f.asset_id = a.asset_id
    LEFT JOIN site_info s ON f.site_id = s.site_id
), grouped AS (
    SELECT date_trunc('month', "timestamp") AS month, site_id, site_name, site_type, location,
           avg(methane_level) AS avg_methane_level, avg(co2_level) AS avg_co2_level, avg(nox_level) AS avg_nox_level,
           count(*) AS total_measurements,
           count(*) FILTER (WHERE data_quality_score >= 0.7) AS high_quality_measurements,
           count(*) FILTER (WHERE alert_status IN ('CRITICAL', 'WARNING')) AS total_alerts,
           avg(temperature) AS avg_temperature, avg(pressure) AS avg_pressure, avg(flow_rate) AS avg_flow_rate
    FROM enriched
    GROUP BY ALL
)
SELECT * EXCLUDE (r), CAST(sign(r) * floor(abs(r) * 100 + 0.5) / 100 AS DECIMAL(5, 2)) AS data_quality_percentage
FROM (SELECT *, 100.0 * high_quality_measurements::DOUBLE / total_measurements AS r FROM grouped)
