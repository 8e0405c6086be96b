SELECT weather_date, outlet_id,
    avg(wind_speed_10m) AS avg_wind_speed, max(wind_speed_10m) AS max_wind_speed,
    avg(temperature_2m) AS avg_temperature, min(temperature_2m) AS min_temperature, max(temperature_2m) AS max_temperature,
    avg(relative_humidity_2m) AS avg_humidity, max(relative_humidity_2m) AS max_humidity,
    count(*) AS weather_reading_count
FROM stg_weather
GROUP BY ALL
