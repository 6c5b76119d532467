-- Latest weather report per site and day.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY site_id, weather_date ORDER BY reported_ts DESC) AS rn
    FROM daily_weather) WHERE rn = 1
