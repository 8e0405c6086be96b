-- The columns of listing_segments that are not estimates.
SELECT *
FROM (
    SELECT listing_id, ln(1 + avg(actual_orders)) AS log_orders,
        sum(cancelled_orders) / nullif(sum(actual_orders), 0) AS cancel_share,
        ln(1 + avg(avg_daily_rank)) AS log_rank, arg_max(cumulative_average_rating, report_date) AS rating
    FROM daily_reporting
    GROUP BY ALL
)
WHERE COLUMNS(*) IS NOT NULL
