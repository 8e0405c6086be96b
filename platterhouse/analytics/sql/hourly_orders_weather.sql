SELECT outlet_id, weather_date, weather_hour, avg_temperature, avg_wind_speed, count(DISTINCT order_id) AS order_count,
    count(DISTINCT order_id) FILTER (status = 'cancelled') AS cancelled_orders
FROM int_hourly_weather
LEFT JOIN (
    SELECT *, order_date AS weather_date, hour(placed_at) AS weather_hour FROM stg_orders JOIN stg_listing USING (listing_id)
) USING (outlet_id, weather_date, weather_hour)
GROUP BY ALL
