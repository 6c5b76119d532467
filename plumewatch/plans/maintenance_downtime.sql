-- Monthly covered maintenance hours per asset (overlaps once) and jobs touching the month.
WITH closed AS (
    SELECT * FROM maintenance_record WHERE end_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY maintenance_id ORDER BY end_ts DESC) = 1
), jobs AS (SELECT * FROM closed WHERE asset_id IS NOT NULL AND end_ts > start_ts),
o AS (
    SELECT *, max(end_ts) OVER (PARTITION BY asset_id ORDER BY start_ts, end_ts
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end FROM jobs
), g AS (
    SELECT *, sum(CASE WHEN prev_end IS NULL OR start_ts > prev_end THEN 1 ELSE 0 END)
              OVER (PARTITION BY asset_id ORDER BY start_ts, end_ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp
    FROM o
), merged AS (SELECT asset_id, min(start_ts) AS s, max(end_ts) AS e FROM g GROUP BY asset_id, grp),
months AS (
    SELECT asset_id, s, e, unnest(generate_series(date_trunc('month', s), date_trunc('month', e - INTERVAL 1 MICROSECOND),
                                                  INTERVAL 1 MONTH)) AS m FROM merged
), cov AS (
    SELECT asset_id, m::DATE AS month,
           sum(epoch_us(least(e, m + INTERVAL 1 MONTH)) - epoch_us(greatest(s, m))) / 1e6 / 3600 AS downtime_hours
    FROM months GROUP BY ALL
), jm AS (
    SELECT asset_id, maintenance_id, unnest(generate_series(date_trunc('month', start_ts),
                                            date_trunc('month', end_ts - INTERVAL 1 MICROSECOND), INTERVAL 1 MONTH)) AS m
    FROM jobs
), cnt AS (SELECT asset_id, m::DATE AS month, count(DISTINCT maintenance_id) AS jobs FROM jm GROUP BY ALL)
SELECT c.asset_id, c.month, c.downtime_hours, COALESCE(n.jobs, 0)::BIGINT AS jobs
FROM cov c LEFT JOIN cnt n ON c.asset_id = n.asset_id AND c.month = n.month
WHERE c.downtime_hours > 0
