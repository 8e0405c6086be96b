SELECT platform_id, date_trunc('hour', placed_at) AS hour_start, platform_name, count(DISTINCT order_id) AS order_count,
    count(DISTINCT order_id) FILTER (status = 'completed') AS completed_orders,
    count(DISTINCT order_id) FILTER (status = 'cancelled') AS cancelled_orders
FROM timed_orders LEFT JOIN stg_listing USING (listing_id) LEFT JOIN stg_platform USING (platform_id)
GROUP BY ALL
