-- Monthly readings and mean methane by location and site type with subtotals.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY emission_id ORDER BY received_ts DESC) AS rn
        FROM emission_readings WHERE emission_id IS NOT NULL) WHERE rn = 1
), r AS (
    SELECT date_trunc('month', c."timestamp")::DATE AS month, s.location, s.site_type, c.methane_level
    FROM cur c LEFT JOIN site_info s ON c.site_id = s.site_id WHERE c."timestamp" IS NOT NULL
)
SELECT month, location, site_type,
       (grouping(month) + grouping(location) + grouping(site_type))::INTEGER AS grouping_level,
       count(*) AS readings, avg(methane_level) AS avg_methane_level
FROM r GROUP BY ROLLUP (month, location, site_type)
