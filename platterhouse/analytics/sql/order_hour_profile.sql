SELECT *, order_count / sum(order_count) OVER (PARTITION BY platform_id) AS share
FROM (
    SELECT platform_id, isodow(placed_at) AS weekday, hour(placed_at) AS hour_utc, count(DISTINCT order_id) AS order_count,
        count(DISTINCT order_id) FILTER (status = 'cancelled') AS cancelled_orders
    FROM timed_orders LEFT JOIN stg_listing USING (listing_id)
    GROUP BY ALL
)
