SELECT DISTINCT ON (listing_id, rank_date, snapshot_at)
    listing_id, day_text(dt) AS rank_date, time_text(ts) AS snapshot_at, is_online, rank_pos AS rank
FROM rank_snapshots
WHERE listing_id IS NOT NULL AND rank_date IS NOT NULL AND rank_pos >= 0
ORDER BY listing_id, rank_date, snapshot_at, rank_pos, is_online DESC NULLS LAST
