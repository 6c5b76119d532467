-- Consecutive distinct reading times of an asset more than six hours apart.
WITH t AS (SELECT DISTINCT asset_id, "timestamp" FROM emission_readings
           WHERE asset_id IS NOT NULL AND "timestamp" IS NOT NULL),
p AS (SELECT *, lag("timestamp") OVER (PARTITION BY asset_id ORDER BY "timestamp") AS prev FROM t)
SELECT asset_id, prev AS gap_start, "timestamp" AS gap_end, (epoch("timestamp") - epoch(prev))::BIGINT AS gap_seconds
FROM p WHERE prev IS NOT NULL AND epoch("timestamp") - epoch(prev) > 21600
