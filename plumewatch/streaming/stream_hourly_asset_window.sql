-- Hourly methane windows per asset counting rows that arrive at most two hours after the window ends.
WITH r AS (
    SELECT *, date_trunc('hour', "timestamp") AS window_start, date_trunc('hour', "timestamp") + INTERVAL 1 HOUR AS window_end
    FROM emission_readings WHERE asset_id IS NOT NULL AND "timestamp" IS NOT NULL
)
SELECT asset_id, window_start, window_end, count(*) AS readings, avg(methane_level) AS avg_methane_level
FROM r WHERE received_ts <= window_end + INTERVAL 2 HOUR GROUP BY ALL
