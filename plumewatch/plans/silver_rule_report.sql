-- Passes and failures of the three silver rules after filling; NULL or NaN fails.
WITH filled AS (
    SELECT COALESCE(methane_level, AVG(methane_level) OVER w) AS methane_level,
           COALESCE(pressure, AVG(pressure) OVER w) AS pressure,
           COALESCE(alert_status, 'UNKNOWN') AS alert_status
    FROM emission_readings
    WINDOW w AS (PARTITION BY asset_id
                 ORDER BY "timestamp" ASC NULLS FIRST, emission_id ASC NULLS FIRST, received_ts ASC NULLS FIRST
                 ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
), checked AS (
    SELECT COALESCE(methane_level BETWEEN 0 AND 100 AND NOT isnan(methane_level), false) AS m,
           COALESCE(pressure BETWEEN 0 AND 1000 AND NOT isnan(pressure), false) AS p,
           COALESCE(alert_status IN ('NORMAL', 'WARNING', 'CRITICAL', 'UNKNOWN'), false) AS s
    FROM filled
)
SELECT 'valid_methane_level' AS rule, count(*) FILTER (WHERE m) AS passed, count(*) FILTER (WHERE NOT m) AS failed FROM checked
UNION ALL
SELECT 'valid_pressure', count(*) FILTER (WHERE p), count(*) FILTER (WHERE NOT p) FROM checked
UNION ALL
SELECT 'valid_alert_status', count(*) FILTER (WHERE s), count(*) FILTER (WHERE NOT s) FROM checked
