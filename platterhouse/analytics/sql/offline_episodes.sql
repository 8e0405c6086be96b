WITH instants AS (
    SELECT listing_id, snapshot_at, bool_or(is_online) AS online
    FROM stg_rank WHERE snapshot_at IS NOT NULL AND is_online IS NOT NULL GROUP BY ALL
), episodes AS (
    SELECT down.listing_id, min(down.snapshot_at) AS started_at, up.snapshot_at AS ended_at, count(*) AS snapshots
    FROM (SELECT * FROM instants WHERE NOT online) down
    ASOF LEFT JOIN (SELECT * FROM instants WHERE online) up ON down.listing_id = up.listing_id AND down.snapshot_at < up.snapshot_at
    GROUP BY ALL
)
SELECT episodes.*, date_sub('second', started_at, ended_at) AS seconds_offline, count(DISTINCT order_id) AS orders_placed
FROM episodes
LEFT JOIN stg_orders o ON o.listing_id = episodes.listing_id AND placed_at >= started_at AND placed_at < ifnull(ended_at, 'infinity')
GROUP BY ALL
