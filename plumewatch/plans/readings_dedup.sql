-- One current version per reading; NULL-id rows once per distinct row.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY emission_id ORDER BY received_ts DESC) AS rn
    FROM emission_readings WHERE emission_id IS NOT NULL) WHERE rn = 1
UNION ALL
SELECT DISTINCT * FROM emission_readings WHERE emission_id IS NULL
