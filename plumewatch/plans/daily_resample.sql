-- Daily means of filled methane and CO2 per asset, over readings.
WITH filled AS (
    SELECT emission_id, asset_id, site_id, "timestamp",
           COALESCE(methane_level, AVG(methane_level) OVER w) AS methane_level,
           COALESCE(co2_level, AVG(co2_level) OVER w) AS co2_level,
           COALESCE(nox_level, AVG(nox_level) OVER w) AS nox_level
    FROM emission_readings
    WINDOW w AS (PARTITION BY asset_id
                 ORDER BY "timestamp" ASC NULLS FIRST, emission_id ASC NULLS FIRST, received_ts ASC NULLS FIRST
                 ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
)
SELECT asset_id, date_trunc('day', "timestamp") AS day, count(*) AS readings,
       avg(methane_level) AS methane_mean, avg(co2_level) AS co2_mean
FROM filled GROUP BY ALL
