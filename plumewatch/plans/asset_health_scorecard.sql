-- Monthly per-asset scorecard for January to March 2025.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY emission_id ORDER BY received_ts DESC) AS rn
        FROM emission_readings WHERE emission_id IS NOT NULL) WHERE rn = 1
), a AS (SELECT DISTINCT asset_id FROM asset WHERE asset_id IS NOT NULL),
g AS (SELECT a.asset_id, m.month FROM a, (VALUES (DATE '2025-01-01'), (DATE '2025-02-01'), (DATE '2025-03-01')) m(month)),
r AS (SELECT asset_id, date_trunc('month', "timestamp")::DATE AS month, count(*) AS readings,
             avg(methane_level) AS avg_methane_level FROM cur WHERE "timestamp" IS NOT NULL GROUP BY ALL),
al AS (SELECT asset_id, date_trunc('month', alert_ts)::DATE AS month, count(DISTINCT alert_id) AS alerts
       FROM alert_history GROUP BY ALL),
mj AS (SELECT asset_id, date_trunc('month', start_ts)::DATE AS month, count(DISTINCT maintenance_id) AS jobs
       FROM maintenance_record GROUP BY ALL),
fc AS (SELECT asset_id, date_trunc('month', calibration_ts)::DATE AS month, count(DISTINCT calibration_id) AS failed
       FROM calibration_records WHERE passed = false GROUP BY ALL)
SELECT g.asset_id, g.month, COALESCE(r.readings, 0)::BIGINT AS readings, r.avg_methane_level,
       COALESCE(al.alerts, 0)::BIGINT AS alerts, COALESCE(mj.jobs, 0)::BIGINT AS maintenance_jobs,
       COALESCE(fc.failed, 0)::BIGINT AS failed_calibrations
FROM g LEFT JOIN r ON g.asset_id = r.asset_id AND g.month = r.month
LEFT JOIN al ON g.asset_id = al.asset_id AND g.month = al.month
LEFT JOIN mj ON g.asset_id = mj.asset_id AND g.month = mj.month
LEFT JOIN fc ON g.asset_id = fc.asset_id AND g.month = fc.month
