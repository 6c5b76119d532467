-- Hourly means of valid methane readings; hours without any take the mean of the measured hours beside them.
WITH cur AS (
    SELECT * FROM emission_readings WHERE emission_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY emission_id ORDER BY received_ts DESC) = 1
), valid AS (
    SELECT * FROM cur r
    WHERE asset_id IS NOT NULL AND "timestamp" IS NOT NULL AND NOT isnan(methane_level) AND methane_level BETWEEN 0 AND 100
      AND COALESCE((SELECT arg_max(passed, (calibration_ts, calibration_id)) FROM calibration_records c
                    WHERE c.asset_id = r.asset_id AND gas = 'METHANE' AND passed IS NOT NULL AND calibration_ts <= r."timestamp"), true)
), h AS (
    SELECT asset_id, date_trunc('hour', "timestamp") AS hour, avg(methane_level) AS m, count(*) AS n FROM valid GROUP BY ALL
), grid AS (
    SELECT asset_id, unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM h GROUP BY asset_id
)
SELECT asset_id, hour,
       COALESCE(m, (last_value(m IGNORE NULLS) OVER (PARTITION BY asset_id ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                    + first_value(m IGNORE NULLS) OVER (PARTITION BY asset_id ORDER BY hour ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) / 2) AS methane_level,
       COALESCE(n, 0) AS valid_readings, CASE WHEN n IS NULL THEN 'substituted' ELSE 'measured' END AS source
FROM grid LEFT JOIN h USING (asset_id, hour)
