-- The columns of order_forecast that are not estimates.
SELECT listing_id, forecast_date,
    count(DISTINCT order_id) FILTER (order_date = forecast_date) AS actual_orders,
    count(DISTINCT order_id) FILTER (order_date = forecast_date - 7) AS naive_orders
FROM (SELECT *, DATE '2024-03-25' + unnest(range(7))::INT AS forecast_date FROM timed_orders)
GROUP BY ALL
HAVING min(order_date) < '2024-03-25'
