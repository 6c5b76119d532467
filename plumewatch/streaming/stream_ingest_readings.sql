-- Every raw reading row, unchanged.
SELECT * FROM emission_readings
