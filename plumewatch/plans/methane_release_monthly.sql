-- Methane released per asset and month: every reading stands until the next one, a day at most.
WITH cur AS (
    SELECT * FROM emission_readings WHERE emission_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY emission_id ORDER BY received_ts DESC) = 1
), span AS (
    SELECT asset_id, methane_level, flow_rate, "timestamp" AS s,
           least(COALESCE(lead("timestamp") OVER (PARTITION BY asset_id ORDER BY "timestamp", emission_id), "timestamp" + INTERVAL 24 HOURS),
                 "timestamp" + INTERVAL 24 HOURS) AS e
    FROM cur
    WHERE asset_id IS NOT NULL AND "timestamp" IS NOT NULL AND methane_level IS NOT NULL AND flow_rate IS NOT NULL
), part AS (
    SELECT asset_id, methane_level, flow_rate, date_trunc('month', s)::DATE AS month,
           epoch_us(least(e, date_trunc('month', s) + INTERVAL 1 MONTH)) - epoch_us(s) AS us FROM span
    UNION ALL
    SELECT asset_id, methane_level, flow_rate, date_trunc('month', e)::DATE, epoch_us(e) - epoch_us(date_trunc('month', e))
    FROM span WHERE date_trunc('month', e) > date_trunc('month', s)
)
SELECT asset_id, month, sum(us / 3.6e9) AS covered_hours, sum(methane_level * flow_rate * us / 3.6e9) AS released,
       sum(methane_level * us / 3.6e9) / sum(us / 3.6e9) AS mean_methane_level
FROM part WHERE us > 0 GROUP BY asset_id, month
