-- Settings inserted, deleted or updated between the 1 Feb and 1 Mar 2025 snapshots.
WITH state AS (
    SELECT t.as_of, c.* FROM (VALUES (TIMESTAMPTZ '2025-02-01 00:00:00+00'), (TIMESTAMPTZ '2025-03-01 00:00:00+00')) t(as_of)
    JOIN asset_config_changes c ON c.changed_ts <= t.as_of
    QUALIFY row_number() OVER (PARTITION BY t.as_of, c.config_id ORDER BY c.change_seq DESC) = 1
), live AS (SELECT * FROM state WHERE lower(change_type) <> 'delete'),
o AS (SELECT * FROM live WHERE as_of = TIMESTAMPTZ '2025-02-01 00:00:00+00'),
n AS (SELECT * FROM live WHERE as_of = TIMESTAMPTZ '2025-03-01 00:00:00+00')
SELECT COALESCE(o.config_id, n.config_id) AS config_id,
       CASE WHEN o.config_id IS NULL THEN 'insert' WHEN n.config_id IS NULL THEN 'delete' ELSE 'update' END AS change_type,
       o.parameter_value AS old_value, n.parameter_value AS new_value
FROM o FULL JOIN n ON o.config_id = n.config_id
WHERE o.config_id IS NULL OR n.config_id IS NULL
   OR o.asset_id IS DISTINCT FROM n.asset_id OR o.parameter_name IS DISTINCT FROM n.parameter_name
   OR o.parameter_value IS DISTINCT FROM n.parameter_value
