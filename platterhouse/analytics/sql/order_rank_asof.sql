WITH states AS (
    SELECT DISTINCT ON (listing_id, snapshot_at) * FROM stg_rank
    WHERE snapshot_at IS NOT NULL
    ORDER BY listing_id, snapshot_at, rank, is_online DESC NULLS LAST
)
SELECT order_id, o.listing_id, placed_at, snapshot_at, rank, is_online
FROM stg_orders o ASOF LEFT JOIN states ON o.listing_id = states.listing_id AND placed_at >= snapshot_at
