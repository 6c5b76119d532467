-- Exact methane percentiles per normalised asset type of the current asset row.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY emission_id ORDER BY received_ts DESC) AS rn
        FROM emission_readings WHERE emission_id IS NOT NULL) WHERE rn = 1
), a AS (
    SELECT asset_id, upper(trim(asset_type)) AS asset_type FROM asset WHERE asset_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY updated_ts DESC) = 1
)
SELECT a.asset_type, count(*) AS readings, quantile_cont(c.methane_level, 0.5) AS p50,
       quantile_cont(c.methane_level, 0.95) AS p95, quantile_cont(c.methane_level, 0.99) AS p99
FROM cur c LEFT JOIN a ON c.asset_id = a.asset_id
WHERE c.methane_level IS NOT NULL AND NOT isnan(c.methane_level)
GROUP BY a.asset_type
