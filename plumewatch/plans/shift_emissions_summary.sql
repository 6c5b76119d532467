-- Readings, mean methane and critical statuses per shift.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY emission_id ORDER BY received_ts DESC) AS rn
        FROM emission_readings WHERE emission_id IS NOT NULL) WHERE rn = 1
), s AS (SELECT DISTINCT * FROM shift_schedule),
att AS (
    SELECT s.shift_id, c.methane_level, c.alert_status FROM cur c
    JOIN s ON s.site_id = c.site_id AND s.shift_start <= c."timestamp" AND c."timestamp" < s.shift_end
    WHERE c.site_id IS NOT NULL AND c."timestamp" IS NOT NULL
), per AS (
    SELECT shift_id, count(*) AS readings, avg(methane_level) AS avg_methane_level,
           count(*) FILTER (WHERE upper(trim(alert_status)) = 'CRITICAL') AS critical
    FROM att GROUP BY shift_id
), base AS (SELECT DISTINCT ON (shift_id) shift_id, site_id, shift_name, shift_start FROM shift_schedule)
SELECT b.shift_id, b.site_id, b.shift_name, b.shift_start, COALESCE(p.readings, 0)::BIGINT AS readings,
       p.avg_methane_level, COALESCE(p.critical, 0)::BIGINT AS critical
FROM base b LEFT JOIN per p ON b.shift_id = p.shift_id
