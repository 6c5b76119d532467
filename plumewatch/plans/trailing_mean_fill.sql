-- Each NULL measure replaced by the mean of the non-NULL raw values among the
-- three rows before it in its asset series (NULL assets form one series).
SELECT emission_id, asset_id, "timestamp", received_ts,
       COALESCE(methane_level, AVG(methane_level) OVER w) AS methane_level,
       COALESCE(co2_level, AVG(co2_level) OVER w) AS co2_level,
       COALESCE(nox_level, AVG(nox_level) OVER w) AS nox_level,
       COALESCE(temperature, AVG(temperature) OVER w) AS temperature,
       COALESCE(pressure, AVG(pressure) OVER w) AS pressure,
       COALESCE(flow_rate, AVG(flow_rate) OVER w) AS flow_rate
FROM emission_readings
WINDOW w AS (PARTITION BY asset_id
             ORDER BY "timestamp" ASC NULLS FIRST, emission_id ASC NULLS FIRST, received_ts ASC NULLS FIRST
             ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
