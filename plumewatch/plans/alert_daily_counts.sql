-- Alerts per UTC day, type and normalised severity.
WITH a AS (SELECT DISTINCT ON (alert_id) * FROM alert_history)
SELECT alert_ts::DATE AS day, alert_type, upper(trim(severity)) AS severity, count(DISTINCT alert_id) AS alerts
FROM a GROUP BY ALL
