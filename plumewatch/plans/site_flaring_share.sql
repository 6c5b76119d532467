-- Monthly flared share of produced gas per site from the latest production reports.
WITH p AS (SELECT * FROM gas_production QUALIFY row_number() OVER (PARTITION BY production_id ORDER BY reported_ts DESC) = 1),
m AS (SELECT site_id, date_trunc('month', production_date)::DATE AS month, sum(gas_volume_mcf) AS gas_volume_mcf,
             sum(flared_volume_mcf) AS flared_volume_mcf FROM p GROUP BY ALL)
SELECT site_id, month, gas_volume_mcf, flared_volume_mcf,
       CASE WHEN gas_volume_mcf > 0 THEN flared_volume_mcf / gas_volume_mcf END AS flared_share
FROM m
