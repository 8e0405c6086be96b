SELECT date_trunc('month', created_at)::DATE AS cohort_month, date_trunc('week', report_date)::DATE AS week_start,
    count(DISTINCT listing_id) AS listings,
    count(DISTINCT listing_id) FILTER (actual_orders > 0) AS active_listings,
    active_listings / count(DISTINCT listing_id) AS active_share,
    sum(actual_orders)::BIGINT AS actual_orders
FROM daily_reporting JOIN stg_listing USING (listing_id)
GROUP BY cohort_month, week_start
