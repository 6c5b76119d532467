-- Asset-days of the daily report that changed after their month closed.
WITH view AS (
    SELECT * FROM (VALUES (TIMESTAMP '2025-01-01', TIMESTAMP '2025-02-01', true), (TIMESTAMP '2025-02-01', TIMESTAMP '2025-03-01', true),
                          (TIMESTAMP '2025-03-01', TIMESTAMP '2025-04-01', true), (TIMESTAMP '2025-01-01', TIMESTAMP '2025-04-01', false))
        v(first_day, closes, closed)
), filled AS (
    SELECT first_day, closes, closed, asset_id, site_id, "timestamp",
           COALESCE(methane_level, AVG(methane_level) OVER w) AS methane_level,
           COALESCE(co2_level, AVG(co2_level) OVER w) AS co2_level,
           COALESCE(nox_level, AVG(nox_level) OVER w) AS nox_level,
           COALESCE(alert_status, 'UNKNOWN') AS alert_status
    FROM emission_readings JOIN view ON NOT closed OR received_ts < closes
    WINDOW w AS (PARTITION BY first_day, closes, asset_id
                 ORDER BY "timestamp" ASC NULLS FIRST, emission_id ASC NULLS FIRST, received_ts ASC NULLS FIRST
                 ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
), report AS (
    SELECT closed, date_trunc('day', "timestamp") AS date, f.asset_id, asset_name, asset_type, operational_status,
           avg(methane_level) AS m, max(methane_level) AS m2, avg(co2_level) AS c, max(co2_level) AS c2, avg(nox_level) AS n, max(nox_level) AS n2,
           avg(CASE f.alert_status WHEN 'NORMAL' THEN 1.0 WHEN 'WARNING' THEN 0.7 WHEN 'CRITICAL' THEN 0.3 ELSE 0.5 END::DOUBLE) AS q,
           count(*) AS k, count(*) FILTER (WHERE alert_status = 'CRITICAL') AS a, count(*) FILTER (WHERE alert_status = 'WARNING') AS b
    FROM filled f LEFT JOIN asset ON f.asset_id = asset.asset_id LEFT JOIN site_info s ON f.site_id = s.site_id
    WHERE "timestamp" >= first_day AND "timestamp" < closes
    GROUP BY ALL
), pair AS (
    SELECT n.*, o.k AS old_k, o.m AS old_m, o.closed AS was,
           list_transform(list_zip([o.m, o.m2, o.c, o.c2, o.n, o.n2, o.q, o.k, o.a, o.b], [n.m, n.m2, n.c, n.c2, n.n, n.n2, n.q, n.k, n.a, n.b]),
                          lambda x: COALESCE(x[1] = x[2] OR abs(x[1] - x[2]) <= 1e-9 * greatest(abs(x[1]), abs(x[2])), x[1] IS NULL AND x[2] IS NULL)) AS same
    FROM report n LEFT JOIN report o ON o.closed AND o.date = n.date AND o.asset_id IS NOT DISTINCT FROM n.asset_id
        AND o.asset_name IS NOT DISTINCT FROM n.asset_name AND o.asset_type IS NOT DISTINCT FROM n.asset_type
        AND o.operational_status IS NOT DISTINCT FROM n.operational_status
    WHERE NOT n.closed
)
SELECT date, asset_id, asset_name, asset_type, operational_status, CASE WHEN was IS NULL THEN 'insert' ELSE 'update' END AS change_type,
       old_k AS old_measurement_count, k AS new_measurement_count, old_m AS old_avg_methane_level, m AS new_avg_methane_level
FROM pair WHERE was IS NULL OR list_contains(same, false)
