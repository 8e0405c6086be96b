SELECT min(seen)::VARCHAR AS min_date, max(seen)::VARCHAR AS max_date
FROM (
    SELECT time_text(placed_at)::DATE AS seen FROM listing_orders
    UNION SELECT day_text(dt)
    FROM (SELECT dt FROM orders_daily UNION SELECT dt FROM rank_snapshots UNION SELECT dt FROM ratings_agg)
)
