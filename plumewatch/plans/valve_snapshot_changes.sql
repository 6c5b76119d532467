-- Valves whose record appeared or changed between the 1 Feb and 1 Mar 2025 snapshots.
WITH state AS (
    SELECT t.as_of, v.* FROM (VALUES (TIMESTAMPTZ '2025-02-01 00:00:00+00'), (TIMESTAMPTZ '2025-03-01 00:00:00+00')) t(as_of)
    JOIN valve_compliance_changes v ON v.inspection_ts <= t.as_of
    QUALIFY row_number() OVER (PARTITION BY t.as_of, v.valve_id ORDER BY v.inspection_ts DESC) = 1
), o AS (SELECT * FROM state WHERE as_of = TIMESTAMPTZ '2025-02-01 00:00:00+00'),
n AS (SELECT * FROM state WHERE as_of = TIMESTAMPTZ '2025-03-01 00:00:00+00')
SELECT n.valve_id, CASE WHEN o.valve_id IS NULL THEN 'insert' ELSE 'update' END AS change_type,
       o.compliance_status AS old_status, n.compliance_status AS new_status
FROM n LEFT JOIN o ON o.valve_id = n.valve_id
WHERE o.valve_id IS NULL OR o.asset_id IS DISTINCT FROM n.asset_id OR o.regulation_id IS DISTINCT FROM n.regulation_id
   OR o.compliance_status IS DISTINCT FROM n.compliance_status OR o.leak_rate_scfh IS DISTINCT FROM n.leak_rate_scfh
