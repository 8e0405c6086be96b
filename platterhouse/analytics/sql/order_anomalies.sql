SELECT *, median(abs(actual_orders - median_orders)) OVER (PARTITION BY listing_id) AS mad,
    if(actual_orders > median_orders, 'spike', 'drop') AS direction
FROM (
    SELECT listing_id, report_date, actual_orders, median(actual_orders) OVER (PARTITION BY listing_id) AS median_orders
    FROM daily_reporting
    WHERE report_date <= DATE '2024-03-31'
)
QUALIFY abs(actual_orders - median_orders) > 3 * greatest(mad, 1)
