-- Critical alerts and critical readings without a counterpart within an hour.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY emission_id ORDER BY received_ts DESC) AS rn
        FROM emission_readings WHERE emission_id IS NOT NULL) WHERE rn = 1
), a AS (
    SELECT DISTINCT ON (alert_id) alert_id, asset_id, alert_ts, severity FROM alert_history
), ca AS (SELECT * FROM a WHERE asset_id IS NOT NULL AND upper(trim(severity)) = 'CRITICAL'),
cr AS (SELECT * FROM cur WHERE asset_id IS NOT NULL AND "timestamp" IS NOT NULL AND upper(trim(alert_status)) = 'CRITICAL')
SELECT 'alert_without_reading' AS kind, ca.alert_id AS item_id, ca.asset_id, ca.alert_ts AS event_ts FROM ca
WHERE NOT EXISTS (SELECT 1 FROM cr WHERE cr.asset_id = ca.asset_id
                  AND cr."timestamp" BETWEEN ca.alert_ts - INTERVAL 1 HOUR AND ca.alert_ts)
UNION ALL
SELECT 'reading_without_alert', cr.emission_id, cr.asset_id, cr."timestamp" FROM cr
WHERE NOT EXISTS (SELECT 1 FROM ca WHERE ca.asset_id = cr.asset_id
                  AND ca.alert_ts BETWEEN cr."timestamp" AND cr."timestamp" + INTERVAL 1 HOUR)
