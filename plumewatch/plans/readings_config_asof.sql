-- The asset's alarm_high_ppm setting in force at each reading's time.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY emission_id ORDER BY received_ts DESC) AS rn
        FROM emission_readings WHERE emission_id IS NOT NULL) WHERE rn = 1
), r AS (SELECT emission_id, asset_id, "timestamp", methane_level FROM cur
           WHERE asset_id IS NOT NULL AND "timestamp" IS NOT NULL),
m AS (
    SELECT r.emission_id, c.change_type, c.parameter_value FROM r JOIN asset_config_changes c
      ON c.asset_id = r.asset_id AND c.parameter_name = 'alarm_high_ppm' AND c.changed_ts <= r."timestamp"
    QUALIFY row_number() OVER (PARTITION BY r.emission_id ORDER BY c.changed_ts DESC, c.change_seq DESC) = 1
)
SELECT r.emission_id, r.asset_id, r."timestamp", r.methane_level,
       CASE WHEN lower(m.change_type) <> 'delete' THEN TRY_CAST(m.parameter_value AS DOUBLE) END AS alarm_high_ppm,
       r.methane_level > (CASE WHEN lower(m.change_type) <> 'delete' THEN TRY_CAST(m.parameter_value AS DOUBLE) END)
           AS above_alarm
FROM r LEFT JOIN m ON r.emission_id = m.emission_id
