-- Hours per UTC day with a methane value, for every day of an asset's span.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY emission_id ORDER BY received_ts DESC) AS rn
        FROM emission_readings WHERE emission_id IS NOT NULL) WHERE rn = 1
), t AS (SELECT * FROM cur WHERE asset_id IS NOT NULL AND "timestamp" IS NOT NULL),
span AS (SELECT asset_id, min("timestamp"::DATE) AS a, max("timestamp"::DATE) AS b FROM t GROUP BY asset_id),
days AS (SELECT asset_id, unnest(generate_series(a, b, INTERVAL 1 DAY))::DATE AS day FROM span),
h AS (SELECT asset_id, "timestamp"::DATE AS day, count(DISTINCT date_trunc('hour', "timestamp")) AS n
      FROM t WHERE methane_level IS NOT NULL GROUP BY ALL)
SELECT d.asset_id, d.day, COALESCE(h.n, 0)::BIGINT AS hours_with_data, COALESCE(h.n, 0) / 24.0 AS availability
FROM days d LEFT JOIN h ON d.asset_id = h.asset_id AND d.day = h.day
