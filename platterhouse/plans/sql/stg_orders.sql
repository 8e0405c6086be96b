SELECT order_id, listing_id, instant AS placed_at, instant::DATE AS order_date, lower(stripped(status)) AS status
FROM (SELECT *, coalesce(time_text(placed_at), TIMESTAMP '1970-01-01') AS instant FROM listing_orders)
WHERE order_id IS NOT NULL AND listing_id IS NOT NULL
