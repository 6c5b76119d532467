-- Maximal runs of consecutive readings with methane above 25.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY emission_id ORDER BY received_ts DESC) AS rn
        FROM emission_readings WHERE emission_id IS NOT NULL) WHERE rn = 1
), s AS (
    SELECT *, COALESCE(methane_level > 25, false) AS member FROM cur
    WHERE asset_id IS NOT NULL AND "timestamp" IS NOT NULL
), f AS (
    SELECT *, CASE WHEN member AND NOT COALESCE(lag(member) OVER w, false) THEN 1 ELSE 0 END AS start
    FROM s WINDOW w AS (PARTITION BY asset_id ORDER BY "timestamp", emission_id)
), g AS (
    SELECT *, sum(start) OVER (PARTITION BY asset_id ORDER BY "timestamp", emission_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island
    FROM f WHERE member
)
SELECT asset_id, min("timestamp") AS episode_start, max("timestamp") AS episode_end, count(*) AS readings,
       max(methane_level) AS peak_methane
FROM g GROUP BY asset_id, island
