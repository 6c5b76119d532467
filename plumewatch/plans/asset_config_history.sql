-- Validity interval of every non-delete version of each setting.
WITH c AS (SELECT DISTINCT * FROM asset_config_changes),
v AS (SELECT *, lead(changed_ts) OVER (PARTITION BY config_id ORDER BY change_seq) AS valid_to FROM c)
SELECT config_id, change_seq, asset_id, parameter_name, parameter_value, changed_ts AS valid_from, valid_to,
       valid_to IS NULL AS is_current
FROM v WHERE lower(change_type) <> 'delete'
