-- Daily per-asset report over silver readings joined to every asset row and site row.
WITH filled AS (
    SELECT emission_id, asset_id, site_id, "timestamp",
           COALESCE(methane_level, AVG(methane_level) OVER w) AS methane_level,
           COALESCE(co2_level, AVG(co2_level) OVER w) AS co2_level,
           COALESCE(nox_level, AVG(nox_level) OVER w) AS nox_level,
           COALESCE(alert_status, 'UNKNOWN') AS alert_status
    FROM emission_readings
    WINDOW w AS (PARTITION BY asset_id
                 ORDER BY "timestamp" ASC NULLS FIRST, emission_id ASC NULLS FIRST, received_ts ASC NULLS FIRST
                 ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
), enriched AS (
    SELECT f.*, a.asset_name, a.asset_type, a.operational_status,
           CASE f.alert_status WHEN 'NORMAL' THEN 1.0 WHEN 'WARNING' THEN 0.7 WHEN 'CRITICAL' THEN 0.3 ELSE 0.5 END::DOUBLE
               AS data_quality_score
    FROM filled f
    LEFT JOIN asset a ON f.asset_id = a.asset_id
    LEFT JOIN site_info s ON f.site_id = s.site_id
)
SELECT date_trunc('day', "timestamp") AS date, asset_id, asset_name, asset_type, operational_status,
       avg(methane_level) AS avg_methane_level, max(methane_level) AS max_methane_level,
       avg(co2_level) AS avg_co2_level, max(co2_level) AS max_co2_level,
       avg(nox_level) AS avg_nox_level, max(nox_level) AS max_nox_level,
       avg(data_quality_score) AS avg_data_quality,
       count(*) AS measurement_count,
       count(*) FILTER (WHERE alert_status = 'CRITICAL') AS critical_alerts,
       count(*) FILTER (WHERE alert_status = 'WARNING') AS warning_alerts
FROM enriched
GROUP BY ALL
