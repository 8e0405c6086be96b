SELECT DISTINCT ON (outlet_id, ts) * FROM fetched_readings
ORDER BY outlet_id, ts, fetched_at DESC, temperature_2m DESC, relative_humidity_2m DESC, wind_speed_10m DESC
