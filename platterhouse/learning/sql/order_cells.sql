-- The columns of demand_baseline_fit that are not estimates.
SELECT order_date, listing_id, count(DISTINCT order_id) AS actual_orders FROM timed_orders GROUP BY ALL
