-- Change feed applied: latest change per setting by sequence, deletes removed.
SELECT config_id, asset_id, parameter_name, parameter_value, changed_ts, change_seq FROM (
    SELECT *, row_number() OVER (PARTITION BY config_id ORDER BY change_seq DESC) AS rn
    FROM asset_config_changes) WHERE rn = 1 AND lower(change_type) <> 'delete'
