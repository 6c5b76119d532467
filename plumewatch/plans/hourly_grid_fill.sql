-- Every hour of an asset's span with the hourly methane mean carried forward.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY emission_id ORDER BY received_ts DESC) AS rn
        FROM emission_readings WHERE emission_id IS NOT NULL) WHERE rn = 1
), t AS (SELECT * FROM cur WHERE asset_id IS NOT NULL AND "timestamp" IS NOT NULL),
span AS (SELECT asset_id, min(date_trunc('hour', "timestamp")) AS a, max(date_trunc('hour', "timestamp")) AS b
         FROM t GROUP BY asset_id),
grid AS (SELECT asset_id, unnest(generate_series(a, b, INTERVAL 1 HOUR)) AS hour FROM span),
m AS (SELECT asset_id, date_trunc('hour', "timestamp") AS hour, avg(methane_level) AS m FROM t GROUP BY ALL)
SELECT g.asset_id, g.hour,
       COALESCE(m.m, last_value(m.m IGNORE NULLS) OVER (PARTITION BY g.asset_id ORDER BY g.hour
                                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS methane_mean,
       m.m IS NULL AS filled
FROM grid g LEFT JOIN m ON g.asset_id = m.asset_id AND g.hour = m.hour
