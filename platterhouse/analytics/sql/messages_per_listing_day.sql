-- The counts of which approx_heavy_listings estimates the largest.
SELECT order_date, listing_id, (sum(count(*)) OVER (PARTITION BY order_date))::BIGINT AS day_rows, count(*) AS n_rows
FROM timed_orders
GROUP BY order_date, listing_id
