-- Methane more than three sample deviations above the asset's previous-24-hour mean.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY emission_id ORDER BY received_ts DESC) AS rn
        FROM emission_readings WHERE emission_id IS NOT NULL) WHERE rn = 1
), r AS (
    SELECT emission_id, asset_id, "timestamp", methane_level, epoch_us("timestamp") AS t FROM cur
    WHERE asset_id IS NOT NULL AND "timestamp" IS NOT NULL AND methane_level IS NOT NULL
), s AS (
    SELECT *, count(methane_level) OVER w AS n, avg(methane_level) OVER w AS baseline_mean,
           stddev_samp(methane_level) OVER w AS baseline_sd
    FROM r WINDOW w AS (PARTITION BY asset_id ORDER BY t RANGE BETWEEN 86399999999 PRECEDING AND 1 PRECEDING)
)
SELECT emission_id, asset_id, "timestamp", methane_level, baseline_mean, baseline_sd,
       (methane_level - baseline_mean) / baseline_sd AS z_score
FROM s WHERE n >= 10 AND baseline_sd > 0 AND (methane_level - baseline_mean) / baseline_sd > 3
