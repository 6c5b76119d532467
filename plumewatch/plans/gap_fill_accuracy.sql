-- How many gaps the trailing-mean fill closes, and how far off it is where the value is known.
WITH cur AS (
    SELECT asset_id, "timestamp" AS ts, emission_id, methane_level, co2_level, nox_level, temperature, pressure, flow_rate
    FROM (SELECT * FROM emission_readings WHERE emission_id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY emission_id ORDER BY received_ts DESC) = 1)
    WHERE asset_id IS NOT NULL AND "timestamp" IS NOT NULL
), long AS (
    FROM cur UNPIVOT INCLUDE NULLS (v FOR measure IN (methane_level, co2_level, nox_level, temperature, pressure, flow_rate))
), g AS (
    SELECT *, avg(v) OVER w AS mean, last_value(v IGNORE NULLS) OVER w AS latest FROM long
    WINDOW w AS (PARTITION BY asset_id, measure ORDER BY ts, emission_id ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
), e AS (
    SELECT *, COALESCE(isfinite(v) AND isfinite(mean), false) AS known, abs(v - mean) AS off, abs(v - latest) AS off_latest FROM g
)
SELECT asset_id, measure, count(*) FILTER (v IS NULL) AS gaps, count(*) FILTER (v IS NULL AND mean IS NOT NULL) AS filled,
       count(*) FILTER (known) AS tested, avg(CASE WHEN off < 1e-9 THEN 0 ELSE off END) FILTER (known) AS mean_abs_error,
       avg(CASE WHEN off_latest < 1e-9 THEN 0 ELSE off_latest END) FILTER (known) AS last_value_error
FROM e GROUP BY asset_id, measure
