-- Monthly mean methane per site against the gas it produced.
WITH em AS (
    SELECT site_id, date_trunc('month', "timestamp")::DATE AS month, avg(methane_level) AS avg_methane_level
    FROM (SELECT * FROM emission_readings WHERE emission_id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY emission_id ORDER BY received_ts DESC) = 1)
    WHERE site_id IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY ALL
), prod AS (
    SELECT site_id, date_trunc('month', production_date)::DATE AS month, sum(gas_volume_mcf) AS gas_volume_mcf
    FROM (SELECT * FROM gas_production QUALIFY row_number() OVER (PARTITION BY production_id ORDER BY reported_ts DESC) = 1)
    WHERE site_id IS NOT NULL GROUP BY ALL
)
SELECT site_id, month, avg_methane_level, gas_volume_mcf, avg_methane_level / nullif(gas_volume_mcf, 0) AS methane_per_mcf
FROM em FULL JOIN prod USING (site_id, month)
