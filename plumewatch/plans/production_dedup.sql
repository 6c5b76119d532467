-- Latest restatement of every production report.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY production_id ORDER BY reported_ts DESC) AS rn
    FROM gas_production) WHERE rn = 1
