SELECT weather_date, weather_hour, outlet_id,
    avg(wind_speed_10m) AS avg_wind_speed, avg(temperature_2m) AS avg_temperature,
    avg(relative_humidity_2m) AS avg_humidity, count(*) AS reading_count
FROM stg_weather
GROUP BY ALL
