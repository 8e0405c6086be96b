SELECT DISTINCT ON (order_date, listing_id)
    day_text(dt) AS order_date, listing_id, cnt_orders AS daily_orders, time_text(ts) AS snapshot_at
FROM orders_daily
WHERE order_date IS NOT NULL AND listing_id IS NOT NULL
ORDER BY order_date, listing_id, snapshot_at DESC NULLS LAST, cnt_orders DESC NULLS LAST
