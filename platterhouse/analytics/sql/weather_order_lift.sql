SELECT temperature_category, wind_category, count(*) AS listing_days, sum(actual_orders)::BIGINT AS actual_orders,
    sum(usual) AS expected_orders, sum(actual_orders) / nullif(sum(usual), 0) AS lift,
    sum(cancelled_orders) / nullif(sum(actual_orders), 0) AS cancellation_rate
FROM (
    SELECT *, avg(actual_orders) OVER (PARTITION BY listing_id, isodow(report_date)) AS usual
    FROM daily_reporting
    WHERE 'No Data' NOT IN (temperature_category, wind_category)
)
GROUP BY ALL
