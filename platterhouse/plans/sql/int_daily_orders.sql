SELECT order_date, listing_id, ifnull(daily_orders, 0) AS aggregated_orders, ifnull(placed, 0) AS actual_orders,
    ifnull(completed, 0) AS completed_orders, ifnull(cancelled, 0) AS cancelled_orders
FROM stg_orders_daily FULL JOIN recounted_orders USING (order_date, listing_id)
