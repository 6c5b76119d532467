-- Rolling mean of hourly means over the hour and the three before it, within the UTC day.
WITH filled AS (
    SELECT emission_id, asset_id, site_id, "timestamp",
           COALESCE(methane_level, AVG(methane_level) OVER w) AS methane_level,
           COALESCE(co2_level, AVG(co2_level) OVER w) AS co2_level,
           COALESCE(nox_level, AVG(nox_level) OVER w) AS nox_level
    FROM emission_readings
    WINDOW w AS (PARTITION BY asset_id
                 ORDER BY "timestamp" ASC NULLS FIRST, emission_id ASC NULLS FIRST, received_ts ASC NULLS FIRST
                 ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
), hourly AS (
    SELECT asset_id, date_trunc('hour', "timestamp") AS hour, count(*) AS readings,
           avg(methane_level) AS methane_mean, avg(co2_level) AS co2_mean, avg(nox_level) AS nox_mean
    FROM filled GROUP BY ALL
)
SELECT *, avg(methane_mean) OVER w AS rolling_3hr_methane, avg(co2_mean) OVER w AS rolling_3hr_co2
FROM hourly
WINDOW w AS (PARTITION BY asset_id, date_trunc('day', hour) ORDER BY epoch(hour)
             RANGE BETWEEN 10800 PRECEDING AND CURRENT ROW)
