SELECT listing_id,
    CASE
        WHEN stg_listing.listing_id IS NULL THEN 'unknown_listing'
        WHEN created_at IS NULL THEN 'no_creation_time'
        WHEN order_date = DATE '1970-01-01' THEN 'unreadable_time'
        ELSE 'before_creation'
    END AS reason,
    sum(placed)::BIGINT AS missing_orders, min(order_date) AS first_day, max(order_date) AS last_day
FROM recounted_orders
ANTI JOIN listing_dates grid (order_date) USING (order_date, listing_id)
LEFT JOIN stg_listing USING (listing_id)
GROUP BY ALL
