-- Travel distance in kilometres as a 32-bit float.
SELECT maintenance_id, travel_distance_miles, (travel_distance_miles * 1.60934::DOUBLE)::FLOAT AS travel_distance_km
FROM maintenance_record
