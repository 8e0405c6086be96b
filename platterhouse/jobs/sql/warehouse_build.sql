SELECT model, CASE model[:3] WHEN 'stg' THEN 'staging' WHEN 'int' THEN 'intermediate' ELSE 'marts' END AS layer,
    row_count, first_day, last_day
FROM (
    SELECT 'daily_reporting', count(*), min(report_date), max(report_date) FROM listing_dates
    UNION ALL SELECT 'int_daily_orders', count(*), min(order_date), max(order_date) FROM int_daily_orders
    UNION ALL SELECT 'int_daily_rank', count(*), min(rank_date), max(rank_date) FROM int_daily_rank
    UNION ALL SELECT 'int_daily_ratings', count(*), min(rating_date), max(rating_date) FROM int_daily_ratings
    UNION ALL SELECT 'int_daily_weather', count(*), min(weather_date), max(weather_date) FROM int_daily_weather
    UNION ALL SELECT 'int_hourly_weather', count(*), min(weather_date), max(weather_date) FROM int_hourly_weather
    UNION ALL SELECT 'stg_orders', count(*), min(order_date), max(order_date) FROM stg_orders
    UNION ALL SELECT 'stg_orders_daily', count(*), min(order_date), max(order_date) FROM stg_orders_daily
    UNION ALL SELECT 'stg_rank', count(*), min(rank_date), max(rank_date) FROM stg_rank
    UNION ALL SELECT 'stg_ratings_agg', count(*), min(rating_date), max(rating_date) FROM stg_ratings_agg
    UNION ALL SELECT 'stg_weather', count(*), min(weather_date), max(weather_date) FROM stg_weather
    UNION ALL SELECT 'stg_listing', count(*), NULL, NULL FROM stg_listing
    UNION ALL SELECT 'stg_outlet', count(*), NULL, NULL FROM stg_outlet
    UNION ALL SELECT 'stg_org', count(*), NULL, NULL FROM stg_org
    UNION ALL SELECT 'stg_platform', count(*), NULL, NULL FROM stg_platform
) extents (model, row_count, first_day, last_day)
