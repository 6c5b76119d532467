-- Monthly share of measured periods within each limit, per asset and regulation.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY emission_id ORDER BY received_ts DESC) AS rn
        FROM emission_readings WHERE emission_id IS NOT NULL) WHERE rn = 1
), r AS (SELECT * FROM cur WHERE asset_id IS NOT NULL AND "timestamp" IS NOT NULL),
longf AS (
    SELECT asset_id, "timestamp", 'METHANE' AS gas, methane_level AS v FROM r
    UNION ALL SELECT asset_id, "timestamp", 'CO2', co2_level FROM r
    UNION ALL SELECT asset_id, "timestamp", 'NOX', nox_level FROM r
), periods AS (
    SELECT asset_id, gas, 'HOURLY' AS averaging_period, date_trunc('hour', "timestamp") AS period_start,
           avg(v) AS mean_value FROM longf GROUP BY ALL
    UNION ALL
    SELECT asset_id, gas, 'DAILY', date_trunc('day', "timestamp"), avg(v) FROM longf GROUP BY ALL
), applicable AS (
    SELECT p.asset_id, g.regulation_id, p.gas, p.period_start, p.mean_value, g.limit_value
    FROM periods p JOIN compliance_regulations g
      ON upper(trim(g.gas)) = p.gas AND upper(trim(g.averaging_period)) = p.averaging_period
     AND g.effective_from <= p.period_start::DATE AND (g.effective_to IS NULL OR p.period_start::DATE <= g.effective_to)
)
SELECT asset_id, regulation_id, date_trunc('month', period_start)::DATE AS month, count(*) AS periods,
       count(*) FILTER (WHERE mean_value > limit_value) AS exceeded,
       1.0 - count(*) FILTER (WHERE mean_value > limit_value) / count(*) AS compliance_share
FROM applicable WHERE mean_value IS NOT NULL GROUP BY ALL
