WITH mix AS (
    SELECT outlet_id, platform_id, count(*) AS listings, ifnull(sum(n), 0)::BIGINT AS order_count
    FROM stg_listing LEFT JOIN (SELECT listing_id, count(DISTINCT order_id) AS n FROM stg_orders GROUP BY ALL) USING (listing_id)
    WHERE outlet_id IS NOT NULL AND platform_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(share * share) OVER (PARTITION BY outlet_id) AS concentration,
    row_number() OVER (PARTITION BY outlet_id ORDER BY order_count DESC, platform_id) = 1 AS is_main
FROM (SELECT *, order_count / nullif(sum(order_count) OVER (PARTITION BY outlet_id), 0) AS share FROM mix)
