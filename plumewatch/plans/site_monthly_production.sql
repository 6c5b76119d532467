-- Monthly volumes per site from the latest production reports.
WITH p AS (SELECT * FROM gas_production QUALIFY row_number() OVER (PARTITION BY production_id ORDER BY reported_ts DESC) = 1)
SELECT site_id, date_trunc('month', production_date)::DATE AS month, count(*) AS reports,
       sum(gas_volume_mcf) AS gas_volume_mcf, sum(condensate_bbl) AS condensate_bbl,
       sum(flared_volume_mcf) AS flared_volume_mcf
FROM p GROUP BY ALL
