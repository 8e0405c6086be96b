WITH weeks AS (
    SELECT platform_id, date_trunc('week', report_date)::DATE AS week_start, platform_name, country_code,
        count(DISTINCT listing_id) FILTER (actual_orders > 0) AS active_listings,
        sum(actual_orders)::BIGINT AS actual_orders,
        sum(completed_orders) / nullif(sum(actual_orders), 0) AS completion_rate,
        avg(avg_daily_rank) AS avg_rank,
        sum(cumulative_average_rating * cumulative_rating_count) / nullif(sum(cumulative_rating_count), 0) AS avg_rating
    FROM daily_reporting
    GROUP BY ALL
)
SELECT this.*, this.actual_orders - earlier.actual_orders AS order_change
FROM weeks this
LEFT JOIN weeks earlier ON earlier.platform_id IS NOT DISTINCT FROM this.platform_id AND earlier.week_start = this.week_start - 7
