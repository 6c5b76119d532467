-- Calibrations, failures and drift per asset and gas.
WITH c AS (SELECT DISTINCT ON (calibration_id) * FROM calibration_records),
d AS (SELECT *, CASE WHEN measured_value IS NOT NULL AND reference_value <> 0
                     THEN 100.0 * (measured_value - reference_value) / reference_value END AS drift FROM c)
SELECT asset_id, gas, count(*) AS calibrations, count(*) FILTER (WHERE passed = false) AS failures,
       avg(drift) AS mean_drift_pct, max(abs(drift)) AS max_abs_drift_pct
FROM d GROUP BY ALL
