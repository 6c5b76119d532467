-- Closed maintenance jobs per asset and start month: cost, crew travel, covered downtime, cost per hour.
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
), per AS (
    SELECT asset_id, date_trunc('month', start_ts)::DATE AS month, count(DISTINCT maintenance_id) AS jobs,
           sum(cost_usd) AS cost_usd, sum(travel_distance_miles * 1.60934::DOUBLE) AS travel_km
    FROM jobs GROUP BY ALL
)
SELECT p.asset_id, p.month, p.jobs, p.cost_usd, p.travel_km, c.downtime_hours,
       CASE WHEN c.downtime_hours <> 0 THEN p.cost_usd / c.downtime_hours END AS cost_per_downtime_hour
FROM per p LEFT JOIN cov c ON p.asset_id = c.asset_id AND p.month = c.month
