SELECT *,
    (SELECT min_date FROM data_date_range) AS start_date, (SELECT max_date FROM data_date_range) AS end_date,
    'temperature_2m,relative_humidity_2m,wind_speed_10m' AS hourly, 'UTC' AS timezone
FROM outlets_geocoded
