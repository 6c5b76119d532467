-- Five assets with the highest mean methane per site and UTC month.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY emission_id ORDER BY received_ts DESC) AS rn
        FROM emission_readings WHERE emission_id IS NOT NULL) WHERE rn = 1
), per AS (
    SELECT site_id, date_trunc('month', "timestamp")::DATE AS month, asset_id,
           avg(methane_level) AS avg_methane_level, count(*) AS readings
    FROM cur WHERE site_id IS NOT NULL AND asset_id IS NOT NULL AND "timestamp" IS NOT NULL AND methane_level IS NOT NULL
    GROUP BY ALL
)
SELECT site_id, month, rank::INTEGER AS rank, asset_id, avg_methane_level, readings FROM (
    SELECT *, row_number() OVER (PARTITION BY site_id, month ORDER BY avg_methane_level DESC, asset_id) AS rank
    FROM per) WHERE rank <= 5
