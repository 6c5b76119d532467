-- Valves non-compliant at the start of February, March and April 2025.
WITH state AS (
    SELECT t.as_of, v.* FROM (VALUES (TIMESTAMPTZ '2025-02-01 00:00:00+00'), (TIMESTAMPTZ '2025-03-01 00:00:00+00'),
                                     (TIMESTAMPTZ '2025-04-01 00:00:00+00')) t(as_of)
    JOIN valve_compliance_changes v ON v.inspection_ts <= t.as_of
    QUALIFY row_number() OVER (PARTITION BY t.as_of, v.valve_id ORDER BY v.inspection_ts DESC) = 1
)
SELECT as_of, valve_id, asset_id, inspection_ts, leak_rate_scfh FROM state
WHERE upper(trim(compliance_status)) = 'NON_COMPLIANT'
