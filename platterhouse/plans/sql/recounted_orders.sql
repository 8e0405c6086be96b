SELECT order_date, listing_id,
    count(DISTINCT order_id) AS placed,
    count(DISTINCT order_id) FILTER (status = 'completed') AS completed,
    count(DISTINCT order_id) FILTER (status = 'cancelled') AS cancelled
FROM stg_orders
GROUP BY ALL
