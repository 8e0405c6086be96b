WITH reports AS (
    SELECT day_text(dt) AS order_date, listing_id, time_text(ts) AS sent, max(cnt_orders) AS n FROM orders_daily GROUP BY ALL
), steps AS (
    SELECT *, n <> lag(n) OVER (PARTITION BY order_date, listing_id ORDER BY sent) AS changed
    FROM reports WHERE COLUMNS(*) IS NOT NULL
)
SELECT order_date, listing_id, count(*) AS snapshots, count(*) FILTER (changed) AS changes,
    arg_min(n, sent) AS first_count, arg_max(n, sent) AS final_count,
    min(sent) AS first_reported_at, max(sent) FILTER (changed) AS last_changed_at
FROM steps
GROUP BY ALL
HAVING changes > 0
