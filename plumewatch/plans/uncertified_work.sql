-- Work done by an inspector whose certificates don't cover that day.
WITH item AS (
    SELECT 'maintenance' AS work_type, maintenance_id AS record_id, start_ts AS work_ts, asset_id, inspector_id FROM (
        SELECT * FROM maintenance_record QUALIFY row_number() OVER (PARTITION BY maintenance_id ORDER BY end_ts DESC NULLS LAST) = 1)
    UNION ALL
    SELECT DISTINCT 'calibration', calibration_id, calibration_ts, asset_id, inspector_id FROM calibration_records
    UNION ALL
    SELECT DISTINCT 'valve_inspection', valve_id, inspection_ts, asset_id, inspector_id FROM valve_compliance_changes
)
SELECT *, CASE WHEN inspector_id IN (SELECT inspector_id FROM inspectors WHERE inspector_id IS NOT NULL)
               THEN 'not_certified' ELSE 'unknown_inspector' END AS reason
FROM item i
WHERE inspector_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM inspectors c WHERE c.inspector_id = i.inspector_id
    AND COALESCE(certified_from <= work_ts::DATE, true) AND COALESCE(certified_to >= work_ts::DATE, true))
