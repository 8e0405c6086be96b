SELECT report_date,
    count(DISTINCT ordered) AS with_orders, count(DISTINCT reported) AS with_reported_count,
    count(DISTINCT rated) AS with_ratings, count(DISTINCT ranked) AS with_rank
FROM (
    SELECT order_date AS report_date, listing_id AS ordered FROM stg_orders
    UNION ALL BY NAME SELECT order_date AS report_date, listing_id AS reported FROM stg_orders_daily
    UNION ALL BY NAME SELECT rating_date AS report_date, listing_id AS rated FROM stg_ratings_agg
    UNION ALL BY NAME SELECT rank_date AS report_date, listing_id AS ranked FROM stg_rank
)
GROUP BY ALL
