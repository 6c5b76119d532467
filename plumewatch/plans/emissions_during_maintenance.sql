-- Readings and mean methane inside and outside valid maintenance jobs per asset.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY emission_id ORDER BY received_ts DESC) AS rn
        FROM emission_readings WHERE emission_id IS NOT NULL) WHERE rn = 1
), closed AS (
    SELECT * FROM maintenance_record WHERE end_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY maintenance_id ORDER BY end_ts DESC) = 1
), jobs AS (SELECT * FROM closed WHERE asset_id IS NOT NULL AND end_ts > start_ts),
assets AS (SELECT DISTINCT asset_id FROM jobs),
r AS (
    SELECT c.asset_id, c.methane_level,
           EXISTS (SELECT 1 FROM jobs j WHERE j.asset_id = c.asset_id AND j.start_ts <= c."timestamp"
                   AND c."timestamp" < j.end_ts) AS inside
    FROM cur c WHERE c."timestamp" IS NOT NULL AND c.asset_id IN (SELECT asset_id FROM assets)
), per AS (
    SELECT asset_id, count(*) FILTER (WHERE inside) AS readings_in, count(*) FILTER (WHERE NOT inside) AS readings_out,
           avg(methane_level) FILTER (WHERE inside) AS methane_in, avg(methane_level) FILTER (WHERE NOT inside) AS methane_out
    FROM r GROUP BY asset_id
)
SELECT a.asset_id, COALESCE(p.readings_in, 0)::BIGINT AS readings_in, COALESCE(p.readings_out, 0)::BIGINT AS readings_out,
       p.methane_in, p.methane_out
FROM assets a LEFT JOIN per p ON a.asset_id = p.asset_id
