SELECT date_value, source
FROM (
    SELECT order_date AS orders FROM int_daily_orders
    UNION ALL BY NAME SELECT rating_date AS ratings FROM int_daily_ratings
    UNION ALL BY NAME SELECT rank_date AS ranks FROM int_daily_rank
    UNION ALL BY NAME SELECT weather_date AS weather FROM int_daily_weather
) UNPIVOT (date_value FOR source IN (COLUMNS(*)))
WHERE date_value > DATE '2024-03-31'
