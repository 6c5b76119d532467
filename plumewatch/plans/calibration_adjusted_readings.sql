-- Methane corrected by reference / measured of the latest passed METHANE calibration at or before the reading.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY emission_id ORDER BY received_ts DESC) AS rn
        FROM emission_readings WHERE emission_id IS NOT NULL) WHERE rn = 1
), r AS (SELECT emission_id, asset_id, "timestamp", methane_level FROM cur
         WHERE asset_id IS NOT NULL AND "timestamp" IS NOT NULL),
m AS (
    SELECT r.emission_id, c.calibration_id, c.reference_value / c.measured_value AS factor
    FROM r JOIN calibration_records c
      ON c.asset_id = r.asset_id AND c.gas = 'METHANE' AND c.passed AND c.measured_value IS NOT NULL
     AND c.measured_value <> 0 AND c.calibration_ts <= r."timestamp"
    QUALIFY row_number() OVER (PARTITION BY r.emission_id ORDER BY c.calibration_ts DESC, c.calibration_id DESC) = 1
)
SELECT r.emission_id, r.asset_id, r."timestamp", r.methane_level, m.calibration_id, m.factor,
       r.methane_level * m.factor AS adjusted_methane_level
FROM r LEFT JOIN m ON r.emission_id = m.emission_id
