-- Share of repairs per asset type after which no leak occurred, by days since the repair.
WITH r AS (
    SELECT * FROM (SELECT * FROM emission_readings WHERE emission_id IS NOT NULL
                   QUALIFY row_number() OVER (PARTITION BY emission_id ORDER BY received_ts DESC) = 1)
    WHERE asset_id IS NOT NULL AND "timestamp" IS NOT NULL
), repair AS (
    SELECT * FROM (SELECT * FROM maintenance_record WHERE end_ts IS NOT NULL
                   QUALIFY row_number() OVER (PARTITION BY maintenance_id ORDER BY end_ts DESC) = 1)
    WHERE end_ts > start_ts AND upper(trim(maintenance_type)) IN ('CORRECTIVE', 'LDAR_REPAIR')
), a AS (
    SELECT asset_id, upper(trim(asset_type)) AS asset_type FROM asset WHERE asset_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY updated_ts DESC) = 1
), followed AS (
    SELECT maintenance_id, p.asset_id, p.end_ts, max("timestamp") AS seen,
           min("timestamp") FILTER (methane_level > 25 AND NOT isnan(methane_level)) AS leak
    FROM repair p JOIN r ON r.asset_id = p.asset_id AND r."timestamp" >= p.end_ts GROUP BY ALL
), d AS (
    SELECT asset_type, leak IS NOT NULL AS leaked, (epoch_us(COALESCE(leak, seen)) - epoch_us(end_ts)) // 86400000000 AS days
    FROM followed LEFT JOIN a USING (asset_id)
), t AS (
    SELECT asset_type, days, count(*) FILTER (leaked) AS leaks,
           sum(count(*)) OVER (PARTITION BY asset_type ORDER BY days DESC)::BIGINT AS at_risk FROM d GROUP BY asset_type, days
)
SELECT asset_type, days, at_risk, leaks, product(1 - leaks / at_risk) OVER (PARTITION BY asset_type ORDER BY days) AS leak_free_share
FROM t WHERE leaks > 0
