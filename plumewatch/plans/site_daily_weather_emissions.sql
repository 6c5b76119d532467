-- Daily mean methane per site with that day's latest weather report.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY emission_id ORDER BY received_ts DESC) AS rn
        FROM emission_readings WHERE emission_id IS NOT NULL) WHERE rn = 1
), d AS (
    SELECT site_id, "timestamp"::DATE AS day, count(*) AS readings, avg(methane_level) AS avg_methane_level
    FROM cur WHERE site_id IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY ALL
), w AS (
    SELECT * FROM daily_weather QUALIFY row_number() OVER (PARTITION BY site_id, weather_date ORDER BY reported_ts DESC) = 1
)
SELECT d.site_id, d.day, d.readings, d.avg_methane_level, w.temp_max_c, w.wind_speed_ms, w.precip_mm
FROM d LEFT JOIN w ON d.site_id = w.site_id AND d.day = w.weather_date
