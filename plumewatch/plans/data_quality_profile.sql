-- NULLs, NaNs and distinct values of every raw readings column.
SELECT 'emission_id' AS column_name, count(*) AS rows, count(*) - count("emission_id") AS null_count,
       0::BIGINT AS nan_count, count(DISTINCT "emission_id") AS distinct_count FROM emission_readings
UNION ALL
SELECT 'asset_id' AS column_name, count(*) AS rows, count(*) - count("asset_id") AS null_count,
       0::BIGINT AS nan_count, count(DISTINCT "asset_id") AS distinct_count FROM emission_readings
UNION ALL
SELECT 'site_id' AS column_name, count(*) AS rows, count(*) - count("site_id") AS null_count,
       0::BIGINT AS nan_count, count(DISTINCT "site_id") AS distinct_count FROM emission_readings
UNION ALL
SELECT 'timestamp' AS column_name, count(*) AS rows, count(*) - count("timestamp") AS null_count,
       0::BIGINT AS nan_count, count(DISTINCT "timestamp") AS distinct_count FROM emission_readings
UNION ALL
SELECT 'methane_level' AS column_name, count(*) AS rows, count(*) - count("methane_level") AS null_count,
       count(*) FILTER (WHERE isnan("methane_level"))::BIGINT AS nan_count, count(DISTINCT "methane_level") AS distinct_count FROM emission_readings
UNION ALL
SELECT 'co2_level' AS column_name, count(*) AS rows, count(*) - count("co2_level") AS null_count,
       count(*) FILTER (WHERE isnan("co2_level"))::BIGINT AS nan_count, count(DISTINCT "co2_level") AS distinct_count FROM emission_readings
UNION ALL
SELECT 'nox_level' AS column_name, count(*) AS rows, count(*) - count("nox_level") AS null_count,
       count(*) FILTER (WHERE isnan("nox_level"))::BIGINT AS nan_count, count(DISTINCT "nox_level") AS distinct_count FROM emission_readings
UNION ALL
SELECT 'temperature' AS column_name, count(*) AS rows, count(*) - count("temperature") AS null_count,
       count(*) FILTER (WHERE isnan("temperature"))::BIGINT AS nan_count, count(DISTINCT "temperature") AS distinct_count FROM emission_readings
UNION ALL
SELECT 'pressure' AS column_name, count(*) AS rows, count(*) - count("pressure") AS null_count,
       count(*) FILTER (WHERE isnan("pressure"))::BIGINT AS nan_count, count(DISTINCT "pressure") AS distinct_count FROM emission_readings
UNION ALL
SELECT 'flow_rate' AS column_name, count(*) AS rows, count(*) - count("flow_rate") AS null_count,
       count(*) FILTER (WHERE isnan("flow_rate"))::BIGINT AS nan_count, count(DISTINCT "flow_rate") AS distinct_count FROM emission_readings
UNION ALL
SELECT 'alert_status' AS column_name, count(*) AS rows, count(*) - count("alert_status") AS null_count,
       0::BIGINT AS nan_count, count(DISTINCT "alert_status") AS distinct_count FROM emission_readings
UNION ALL
SELECT 'received_ts' AS column_name, count(*) AS rows, count(*) - count("received_ts") AS null_count,
       0::BIGINT AS nan_count, count(DISTINCT "received_ts") AS distinct_count FROM emission_readings
UNION ALL
SELECT 'source_file' AS column_name, count(*) AS rows, count(*) - count("source_file") AS null_count,
       0::BIGINT AS nan_count, count(DISTINCT "source_file") AS distinct_count FROM emission_readings
