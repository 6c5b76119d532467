-- Every site shift on duty at each reading's time (NULLs when none).
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY emission_id ORDER BY received_ts DESC) AS rn
        FROM emission_readings WHERE emission_id IS NOT NULL) WHERE rn = 1
), s AS (SELECT DISTINCT * FROM shift_schedule)
SELECT c.emission_id, c.site_id, c."timestamp", s.shift_id, s.shift_name, s.crew_code
FROM cur c LEFT JOIN s ON s.site_id = c.site_id AND s.shift_start <= c."timestamp" AND c."timestamp" < s.shift_end
WHERE c.site_id IS NOT NULL AND c."timestamp" IS NOT NULL
