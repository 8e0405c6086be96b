-- What approx_distinct_orders estimates.
SELECT platform_id, grain, period_start, count(*) AS n_rows,
    count(DISTINCT order_id) AS orders, count(DISTINCT listing_id) AS listings
FROM (
    SELECT *, unnest(['day', 'week', 'all']) AS grain,
        unnest([order_date, date_trunc('week', order_date)::DATE, NULL]) AS period_start
    FROM timed_orders LEFT JOIN stg_listing USING (listing_id)
)
GROUP BY ALL
