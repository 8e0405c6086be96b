-- The columns of order_cancellation_risk that are not estimates.
SELECT order_id, listing_id, placed_at, bool_or(status = 'cancelled') AS cancelled
FROM timed_orders
WHERE status IN ('completed', 'cancelled') AND order_date >= '2024-03-25'
GROUP BY ALL
