WITH tallies AS (
    SELECT platform_id, report_date, count(*) AS listings, count(nullif(actual_orders, 0)) AS orders,
        count(cumulative_rating_count) AS ratings, count(avg_daily_rank) AS ranks, count(weather_reading_count) AS weather,
        count(order_date) AS orders_daily
    FROM daily_reporting report
    LEFT JOIN stg_orders_daily reported ON reported.listing_id = report.listing_id AND order_date = report_date
    GROUP BY ALL
)
SELECT platform_id, report_date, feed, listings, covered, covered / listings AS coverage,
    median(coverage) OVER (PARTITION BY platform_id, feed) AS usual_coverage,
    round(usual_coverage - 2 * coverage, 9) > 0 AS dropped
FROM tallies UNPIVOT (covered FOR feed IN (orders, orders_daily, ratings, ranks, weather))
