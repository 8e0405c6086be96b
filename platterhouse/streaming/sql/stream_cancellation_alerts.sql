SELECT listing_id, window_start, window_start + INTERVAL 6 HOUR AS window_end, count(DISTINCT order_id) AS order_count,
    count(DISTINCT order_id) FILTER (status = 'cancelled') AS cancelled_orders
FROM (SELECT *, date_trunc('hour', placed_at) - to_hours(unnest(range(6))) AS window_start FROM timed_orders)
GROUP BY ALL
HAVING order_count >= 5 AND 2 * cancelled_orders >= order_count
