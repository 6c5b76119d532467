-- Hourly and daily methane / CO2 per asset against rolling 3-hour and 8-day
-- baselines, trend labels compared at 6 decimals, changes rounded half away from zero.
WITH filled AS (
    SELECT asset_id, site_id, "timestamp",
           COALESCE(methane_level, AVG(methane_level) OVER w) AS methane_level,
           COALESCE(co2_level, AVG(co2_level) OVER w) AS co2_level,
           COALESCE(nox_level, AVG(nox_level) OVER w) AS nox_level
    FROM emission_readings
    WINDOW w AS (PARTITION BY asset_id
                 ORDER BY "timestamp" ASC NULLS FIRST, emission_id ASC NULLS FIRST, received_ts ASC NULLS FIRST
                 ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
), enriched AS (
    SELECT f.*, a.asset_name, a.asset_type,
           date_trunc('hour', f."timestamp") AS timestamp_hour, date_trunc('day', f."timestamp") AS timestamp_day
    FROM filled f
    LEFT JOIN asset a ON f.asset_id = a.asset_id
    LEFT JOIN site_info s ON f.site_id = s.site_id
), hourly AS (
    SELECT asset_id, timestamp_day, timestamp_hour, asset_name, asset_type,
           avg(methane_level) AS hourly_methane_level, avg(co2_level) AS hourly_co2_level,
           avg(nox_level) AS hourly_nox_level
    FROM enriched GROUP BY ALL
), daily AS (
    SELECT asset_id, timestamp_day, avg(methane_level) AS daily_methane_level, avg(co2_level) AS daily_co2_level
    FROM enriched GROUP BY ALL
), weekly AS (
    SELECT *, avg(daily_methane_level) OVER wd AS weekly_avg_methane, avg(daily_co2_level) OVER wd AS weekly_avg_co2
    FROM daily
    WINDOW wd AS (PARTITION BY asset_id ORDER BY epoch(timestamp_day) RANGE BETWEEN 604800 PRECEDING AND CURRENT ROW)
), joined AS (
    SELECT h.*, w.daily_methane_level, w.daily_co2_level, w.weekly_avg_methane, w.weekly_avg_co2
    FROM hourly h LEFT JOIN weekly w ON h.asset_id = w.asset_id AND h.timestamp_day = w.timestamp_day
), rolled AS (
    SELECT *, avg(hourly_methane_level) OVER wh AS rolling_3hr_methane, avg(hourly_co2_level) OVER wh AS rolling_3hr_co2
    FROM joined
    WINDOW wh AS (PARTITION BY asset_id, timestamp_day ORDER BY epoch(timestamp_hour)
                  RANGE BETWEEN 10800 PRECEDING AND CURRENT ROW)
), pct AS (
    SELECT *,
           CASE WHEN rolling_3hr_methane <> 0
                THEN 100.0 * (hourly_methane_level - rolling_3hr_methane) / rolling_3hr_methane END AS ip,
           CASE WHEN weekly_avg_methane <> 0
                THEN 100.0 * (daily_methane_level - weekly_avg_methane) / weekly_avg_methane END AS wp
    FROM rolled
), rounded AS (
    SELECT *, sign(ip) * floor(abs(ip) * 100 + 0.5) / 100 AS ipr, sign(wp) * floor(abs(wp) * 100 + 0.5) / 100 AS wpr
    FROM pct
)
SELECT asset_id, timestamp_day, timestamp_hour, asset_name, asset_type,
       hourly_methane_level, hourly_co2_level, hourly_nox_level, daily_methane_level, daily_co2_level,
       weekly_avg_methane, weekly_avg_co2, rolling_3hr_methane, rolling_3hr_co2,
       CASE WHEN floor(hourly_methane_level * 1e6 + 0.5) > floor(rolling_3hr_methane * 1e6 + 0.5) THEN 'INCREASING'
            WHEN floor(hourly_methane_level * 1e6 + 0.5) < floor(rolling_3hr_methane * 1e6 + 0.5) THEN 'DECREASING'
            ELSE 'STABLE' END AS intraday_methane_trend,
       CASE WHEN floor(daily_methane_level * 1e6 + 0.5) > floor(weekly_avg_methane * 1e6 + 0.5) THEN 'INCREASING'
            WHEN floor(daily_methane_level * 1e6 + 0.5) < floor(weekly_avg_methane * 1e6 + 0.5) THEN 'DECREASING'
            ELSE 'STABLE' END AS weekly_methane_trend,
       CASE WHEN abs(ipr) <= 999.99 THEN CAST(ipr AS DECIMAL(5, 2)) END AS intraday_methane_change_pct,
       CASE WHEN abs(wpr) <= 999.99 THEN CAST(wpr AS DECIMAL(5, 2)) END AS weekly_methane_change_pct
FROM rounded
