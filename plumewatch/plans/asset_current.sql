-- Latest export row per non-NULL asset.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY asset_id ORDER BY updated_ts DESC) AS rn
    FROM asset WHERE asset_id IS NOT NULL) WHERE rn = 1
