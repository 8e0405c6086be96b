WITH starts AS (
    SELECT listing_id, placed_at AS started_at
    FROM (SELECT DISTINCT listing_id, placed_at FROM timed_orders)
    QUALIFY (placed_at <= lag(placed_at) OVER (PARTITION BY listing_id ORDER BY placed_at) + INTERVAL 15 MINUTE) IS NOT TRUE
)
SELECT o.listing_id, started_at, max(placed_at) AS ended_at, count(DISTINCT order_id) AS order_count
FROM timed_orders o ASOF JOIN starts ON o.listing_id = starts.listing_id AND placed_at >= started_at
GROUP BY ALL
HAVING order_count >= 3
