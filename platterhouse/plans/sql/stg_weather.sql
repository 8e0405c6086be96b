SELECT outlet_id, ts AS weather_timestamp, ts::DATE AS weather_date, hour(ts) AS weather_hour,
    wind_speed_10m, temperature_2m, relative_humidity_2m
FROM weather
WHERE outlet_id IS NOT NULL AND ts IS NOT NULL
