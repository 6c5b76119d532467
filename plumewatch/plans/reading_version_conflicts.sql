-- Readings delivered in two or more differing versions.
WITH d AS (SELECT DISTINCT * FROM emission_readings WHERE emission_id IS NOT NULL)
SELECT emission_id, count(*) AS versions, min(received_ts) AS first_received, max(received_ts) AS last_received,
       arg_min_null(methane_level, received_ts) AS first_methane, arg_max_null(methane_level, received_ts) AS last_methane
FROM d GROUP BY emission_id HAVING count(*) >= 2
