-- First arrival of every non-NULL emission_id.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY emission_id ORDER BY received_ts) AS rn
    FROM emission_readings WHERE emission_id IS NOT NULL) WHERE rn = 1
