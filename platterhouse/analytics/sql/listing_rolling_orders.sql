SELECT listing_id, this.order_date, this.actual_orders,
    sum(earlier.actual_orders) FILTER (this.order_date - earlier.order_date < 7)::BIGINT AS orders_7d,
    sum(earlier.actual_orders) FILTER (this.order_date - earlier.order_date < 28)::BIGINT AS orders_28d,
    sum(earlier.actual_orders)::BIGINT AS orders_to_date,
    sum(earlier.completed_orders) FILTER (this.order_date - earlier.order_date < 7) / nullif(orders_7d, 0) AS completion_rate_7d
FROM int_daily_orders this JOIN int_daily_orders earlier USING (listing_id)
WHERE earlier.order_date <= this.order_date AND DATE '1970-01-01' NOT IN (earlier.order_date, this.order_date)
GROUP BY listing_id, this.order_date, this.actual_orders
