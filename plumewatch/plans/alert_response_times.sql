-- Alerts, acknowledgements and response delays per asset.
WITH a AS (SELECT DISTINCT ON (alert_id) * FROM alert_history),
r AS (
    SELECT asset_id, CASE WHEN acknowledged_ts >= alert_ts THEN (epoch_us(acknowledged_ts) - epoch_us(alert_ts)) / 1e6 END AS ack,
           CASE WHEN cleared_ts >= alert_ts THEN (epoch_us(cleared_ts) - epoch_us(alert_ts)) / 1e6 END AS clr
    FROM a WHERE asset_id IS NOT NULL
)
SELECT asset_id, count(*) AS alerts, count(ack) AS acknowledged, quantile_cont(ack, 0.5) AS median_ack_seconds,
       quantile_cont(ack, 0.9) AS p90_ack_seconds, avg(clr) AS mean_clear_seconds
FROM r GROUP BY asset_id
