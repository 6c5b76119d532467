-- Runs of five or more consecutive readings with one non-NULL methane value.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY emission_id ORDER BY received_ts DESC) AS rn
        FROM emission_readings WHERE emission_id IS NOT NULL) WHERE rn = 1
), s AS (
    SELECT *, lag(methane_level) OVER w AS prev_m, lag(methane_level IS NOT NULL) OVER w AS prev_member
    FROM cur WHERE asset_id IS NOT NULL AND "timestamp" IS NOT NULL
    WINDOW w AS (PARTITION BY asset_id ORDER BY "timestamp", emission_id)
), f AS (
    SELECT *, CASE WHEN methane_level IS NOT NULL
                    AND NOT (COALESCE(prev_member, false) AND COALESCE(methane_level = prev_m, false))
                   THEN 1 ELSE 0 END AS start
    FROM s
), g AS (
    SELECT *, sum(start) OVER (PARTITION BY asset_id ORDER BY "timestamp", emission_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island
    FROM f WHERE methane_level IS NOT NULL
)
SELECT asset_id, min("timestamp") AS run_start, max("timestamp") AS run_end, count(*) AS readings,
       first(methane_level) AS methane_level
FROM g GROUP BY asset_id, island HAVING count(*) >= 5
