-- The columns of listing_churn_risk that are not estimates.
SELECT listing_id, count(DISTINCT order_id) FILTER (order_date BETWEEN '2024-03-11' AND '2024-03-17') AS recent_orders,
    NOT bool_or(order_date BETWEEN '2024-03-25' AND '2024-03-31') AS churned
FROM stg_orders
GROUP BY ALL
HAVING recent_orders > 0
