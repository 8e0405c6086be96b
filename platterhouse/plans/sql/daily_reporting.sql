SELECT report_date, listing_id, outlet_id, platform_id, stg_org.org_id, org_name, outlet_name,
    latitude AS outlet_latitude, longitude AS outlet_longitude, platform_name, platform_group, country_code,
    ifnull(aggregated_orders, 0) AS aggregated_orders, ifnull(actual_orders, 0) AS actual_orders,
    ifnull(completed_orders, 0) AS completed_orders, ifnull(cancelled_orders, 0) AS cancelled_orders,
    (20000 * completed_orders + actual_orders) // nullif(2 * actual_orders, 0) / 10000 AS completion_rate,
    cumulative_rating_count, cumulative_average_rating,
    ifnull(daily_rating_count_delta, 0) AS daily_new_ratings, daily_rating_delta,
    avg_daily_rank, min_daily_rank AS best_rank_of_day, max_daily_rank AS worst_rank_of_day,
    was_online_any_time AS was_online,
    (20000 * online_snapshot_count + rank_snapshot_count) // (2 * rank_snapshot_count) / 10000 AS online_percentage,
    avg_temperature, min_temperature, max_temperature, avg_wind_speed, max_wind_speed,
    avg_humidity, max_humidity, weather_reading_count,
    if(cumulative_average_rating >= 4.2e0, 'High', if(cumulative_average_rating >= 3.5e0, 'Medium', 'Low')) AS rating_tier,
    CASE
        WHEN actual_orders >= 50 THEN 'High Volume' WHEN actual_orders >= 10 THEN 'Medium Volume'
        WHEN actual_orders >= 1 THEN 'Low Volume' ELSE 'No Orders'
    END AS order_volume_tier,
    CASE
        WHEN degrees >= 25 THEN 'Hot' WHEN degrees >= 10 THEN 'Moderate' WHEN degrees < 10 THEN 'Cold' ELSE 'No Data'
    END AS temperature_category,
    CASE
        WHEN kmh >= 30 THEN 'Strong Wind' WHEN kmh >= 10 THEN 'Moderate Wind' WHEN kmh < 10 THEN 'Calm' ELSE 'No Data'
    END AS wind_category
FROM listing_dates
LEFT JOIN stg_outlet USING (outlet_id)
LEFT JOIN stg_org ON stg_org.org_id = stg_outlet.org_id
LEFT JOIN stg_platform USING (platform_id)
LEFT JOIN int_daily_orders counted (report_date) USING (report_date, listing_id)
LEFT JOIN int_daily_ratings rated (report_date) USING (report_date, listing_id)
LEFT JOIN int_daily_rank ranked (report_date) USING (report_date, listing_id)
LEFT JOIN (
    SELECT *, round(avg_temperature, 9) AS degrees, round(avg_wind_speed, 9) AS kmh FROM int_daily_weather
) measured (report_date) USING (report_date, outlet_id)
