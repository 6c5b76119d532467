-- Per UTC day: readings, readings more than an hour late, share and largest delay.
SELECT "timestamp"::DATE AS day, count(*) AS readings,
       count(*) FILTER (WHERE epoch_us(received_ts) - epoch_us("timestamp") > 3600000000) AS late,
       count(*) FILTER (WHERE epoch_us(received_ts) - epoch_us("timestamp") > 3600000000) / count(*) AS late_share,
       max(floor((epoch_us(received_ts) - epoch_us("timestamp")) / 1000000))::BIGINT AS max_delay_seconds
FROM emission_readings WHERE "timestamp" IS NOT NULL GROUP BY ALL
