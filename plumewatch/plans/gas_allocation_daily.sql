-- Own gas volume of each asset and day, and its share of the volumes reported for its site only.
WITH rep AS (
    SELECT * FROM (SELECT * FROM gas_production QUALIFY row_number() OVER (PARTITION BY production_id ORDER BY reported_ts DESC) = 1)
    WHERE site_id IS NOT NULL AND isfinite(gas_volume_mcf)
), flow AS (
    SELECT site_id, "timestamp"::DATE AS production_date, asset_id, avg(flow_rate) AS flow
    FROM (SELECT * FROM emission_readings WHERE emission_id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY emission_id ORDER BY received_ts DESC) = 1)
    WHERE asset_id IS NOT NULL AND isfinite(flow_rate) AND flow_rate >= 0 GROUP BY ALL HAVING avg(flow_rate) > 0
), site AS (
    SELECT site_id, production_date, sum(gas_volume_mcf) AS volume FROM rep WHERE asset_id IS NULL GROUP BY ALL
), part AS (
    SELECT site_id, production_date, asset_id, gas_volume_mcf AS own, 0 AS shared FROM rep WHERE asset_id IS NOT NULL
    UNION ALL
    SELECT site_id, production_date, asset_id, 0,
           volume * flow / (SELECT sum(flow) FROM flow g WHERE g.site_id = site.site_id AND g.production_date = site.production_date)
    FROM site JOIN flow USING (site_id, production_date)
    UNION ALL
    SELECT site_id, production_date, NULL, 0, volume FROM site ANTI JOIN flow USING (site_id, production_date)
)
SELECT site_id, production_date, asset_id, sum(own)::DOUBLE AS own_volume_mcf, sum(shared)::DOUBLE AS shared_volume_mcf FROM part GROUP BY ALL
