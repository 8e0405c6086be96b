-- Every listing, with the days and orders on which rank_uplift_estimate rests.
SELECT listing_id, count(report_date) AS observed_days, sum(actual_orders)::BIGINT AS actual_orders
FROM stg_listing
LEFT JOIN (
    SELECT listing_id, report_date, actual_orders
    FROM daily_reporting JOIN int_daily_rank crawled (report_date) USING (report_date, listing_id)
) USING (listing_id)
GROUP BY ALL
