SELECT order_id, count(*) AS messages, count(DISTINCT (listing_id, order_date)) AS times_counted,
    count(DISTINCT listing_id) > 1 AS listing_differs, count(DISTINCT order_date) > 1 AS day_differs,
    count(DISTINCT status) FILTER (status IN ('completed', 'cancelled')) = 2 AS outcome_differs
FROM stg_orders
GROUP BY order_id
HAVING listing_differs OR day_differs OR outcome_differs
