-- Leaks with the first methane alert and repair from their start on, and whether they came back within a week.
WITH s AS (
    SELECT *, COALESCE(methane_level > 25 AND NOT isnan(methane_level), false) AS high FROM (
        SELECT * FROM emission_readings WHERE emission_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY emission_id ORDER BY received_ts DESC) = 1)
    WHERE asset_id IS NOT NULL AND "timestamp" IS NOT NULL
), g AS (
    SELECT *, row_number() OVER (PARTITION BY asset_id ORDER BY "timestamp", emission_id)
              - row_number() OVER (PARTITION BY asset_id, high ORDER BY "timestamp", emission_id) AS island FROM s
), leak AS (
    SELECT arg_min(emission_id, ("timestamp", emission_id)) AS emission_id, asset_id, min("timestamp") AS episode_start,
           max("timestamp") AS episode_end, max(methane_level) AS peak_methane
    FROM g WHERE high GROUP BY asset_id, island
), repair AS (
    SELECT * FROM (SELECT * FROM maintenance_record WHERE end_ts IS NOT NULL
                   QUALIFY row_number() OVER (PARTITION BY maintenance_id ORDER BY end_ts DESC) = 1)
    WHERE end_ts > start_ts AND upper(trim(maintenance_type)) IN ('CORRECTIVE', 'LDAR_REPAIR')
), traced AS (
    SELECT l.*, (SELECT min(alert_ts) FROM alert_history a WHERE a.asset_id = l.asset_id AND a.alert_ts >= l.episode_start
                 AND upper(trim(a.alert_type)) = 'HIGH_METHANE') AS alert_ts,
           (SELECT arg_min((maintenance_id, start_ts, end_ts), (start_ts, maintenance_id)) FROM repair r
            WHERE r.asset_id = l.asset_id AND r.start_ts >= l.episode_start) AS r
    FROM leak l
)
SELECT emission_id, asset_id, episode_start, episode_end, peak_methane, alert_ts,
       r[1] AS maintenance_id, r[2] AS repair_start, r[3] AS repair_end,
       CASE WHEN r IS NOT NULL THEN EXISTS (SELECT 1 FROM leak n WHERE n.asset_id = t.asset_id AND n.episode_start >= r[3]
                                            AND n.episode_start < r[3] + INTERVAL 7 DAYS) END AS recurred
FROM traced t
