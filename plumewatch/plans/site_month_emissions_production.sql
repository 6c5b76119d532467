-- Monthly mean methane per site beside the site's monthly production.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY emission_id ORDER BY received_ts DESC) AS rn
        FROM emission_readings WHERE emission_id IS NOT NULL) WHERE rn = 1
), e AS (
    SELECT site_id, date_trunc('month', "timestamp")::DATE AS month, count(*) AS readings,
           avg(methane_level) AS avg_methane_level
    FROM cur WHERE site_id IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY ALL
), p AS (
    SELECT site_id, date_trunc('month', production_date)::DATE AS month, sum(gas_volume_mcf) AS gas_volume_mcf,
           sum(flared_volume_mcf) AS flared_volume_mcf
    FROM (SELECT * FROM gas_production
          QUALIFY row_number() OVER (PARTITION BY production_id ORDER BY reported_ts DESC) = 1)
    WHERE site_id IS NOT NULL GROUP BY ALL
)
SELECT COALESCE(e.site_id, p.site_id) AS site_id, COALESCE(e.month, p.month) AS month, e.readings,
       e.avg_methane_level, p.gas_volume_mcf, p.flared_volume_mcf
FROM e FULL JOIN p ON e.site_id = p.site_id AND e.month = p.month
