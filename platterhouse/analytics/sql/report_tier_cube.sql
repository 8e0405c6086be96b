SELECT ifnull(COLUMNS('_tier$|_category$'), 'All'), count(*) AS listing_days, count(DISTINCT listing_id) AS listings,
    sum(actual_orders)::BIGINT AS actual_orders, avg(actual_orders) AS avg_orders
FROM daily_reporting
GROUP BY CUBE (rating_tier, order_volume_tier, temperature_category, wind_category)
HAVING listing_days > 0
