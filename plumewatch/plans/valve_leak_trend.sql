-- Runs of three or more consecutive inspections with a leak rate above the previous one.
WITH i AS (SELECT DISTINCT valve_id, inspection_ts, leak_rate_scfh FROM valve_compliance_changes),
p AS (SELECT *, lag(leak_rate_scfh) OVER (PARTITION BY valve_id ORDER BY inspection_ts) AS prev FROM i),
f AS (SELECT *, COALESCE(leak_rate_scfh > prev, false) AS rising FROM p),
s AS (SELECT *, CASE WHEN rising AND NOT COALESCE(lag(rising) OVER w, false) THEN 1 ELSE 0 END AS start
      FROM f WINDOW w AS (PARTITION BY valve_id ORDER BY inspection_ts)),
g AS (SELECT *, sum(start) OVER (PARTITION BY valve_id ORDER BY inspection_ts
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island
      FROM s WHERE rising)
SELECT valve_id, min(inspection_ts) AS run_start, max(inspection_ts) AS run_end, count(*) AS rises,
       arg_min_null(prev, inspection_ts) AS leak_before, arg_max_null(leak_rate_scfh, inspection_ts) AS leak_after
FROM g GROUP BY valve_id, island HAVING count(*) >= 3
