-- Latest inspection row per valve.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY valve_id ORDER BY inspection_ts DESC) AS rn
    FROM valve_compliance_changes) WHERE rn = 1
