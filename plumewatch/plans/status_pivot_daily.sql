-- Readings per asset and UTC day by normalised alert status.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY emission_id ORDER BY received_ts DESC) AS rn
        FROM emission_readings WHERE emission_id IS NOT NULL) WHERE rn = 1
)
SELECT asset_id, "timestamp"::DATE AS day,
       count(*) FILTER (WHERE upper(trim(alert_status)) = 'NORMAL') AS normal,
       count(*) FILTER (WHERE upper(trim(alert_status)) = 'WARNING') AS warning,
       count(*) FILTER (WHERE upper(trim(alert_status)) = 'CRITICAL') AS critical,
       count(*) FILTER (WHERE alert_status IS NULL OR upper(trim(alert_status)) = 'UNKNOWN') AS unknown,
       count(*) FILTER (WHERE alert_status IS NOT NULL
                        AND upper(trim(alert_status)) NOT IN ('NORMAL', 'WARNING', 'CRITICAL', 'UNKNOWN')) AS other
FROM cur WHERE "timestamp" IS NOT NULL GROUP BY ALL
