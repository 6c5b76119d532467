-- Latest reading per asset by time, then arrival, then id.
SELECT asset_id, "timestamp" AS last_timestamp, emission_id, methane_level, alert_status FROM (
    SELECT *, row_number() OVER (PARTITION BY asset_id ORDER BY "timestamp" DESC, received_ts DESC, emission_id DESC) AS rn
    FROM emission_readings WHERE asset_id IS NOT NULL AND "timestamp" IS NOT NULL) WHERE rn = 1
