WITH weekly AS (
    SELECT platform_id, date_trunc('week', order_date)::DATE AS week_start, listing_id, outlet_id,
        count(DISTINCT order_id) AS completed_orders
    FROM timed_orders JOIN stg_listing USING (listing_id)
    WHERE status = 'completed' AND platform_id IS NOT NULL
    GROUP BY ALL
)
SELECT platform_id, week_start, row_number() OVER (board ORDER BY completed_orders DESC, listing_id) AS place,
    listing_id, outlet_name, completed_orders, completed_orders / sum(completed_orders) OVER board AS share
FROM weekly LEFT JOIN stg_outlet USING (outlet_id)
WINDOW board AS (PARTITION BY platform_id, week_start)
QUALIFY place <= 10
