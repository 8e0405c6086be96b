SELECT outlet_id, latitude, longitude, min(hour_start)::DATE::VARCHAR AS start_date, max(hour_start)::DATE::VARCHAR AS end_date,
    count(*) AS missing_hours, 'temperature_2m,relative_humidity_2m,wind_speed_10m' AS hourly, 'UTC' AS timezone
FROM (
    SELECT *, hour_start::DATE - dense_rank() OVER (PARTITION BY outlet_id ORDER BY hour_start::DATE)::INT AS run
    FROM absent_hours
) JOIN stg_outlet USING (outlet_id)
GROUP BY outlet_id, latitude, longitude, run
