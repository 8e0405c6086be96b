SELECT listing_id, seen AS last_seen_at, rank_pos AS rank, is_online, min(rank_pos) OVER listing AS best_rank,
    max(seen) FILTER (is_online) OVER listing AS last_online_at
FROM (SELECT *, time_text(ts) AS seen FROM rank_snapshots)
WHERE listing_id IS NOT NULL AND day_text(dt) IS NOT NULL AND seen IS NOT NULL AND rank_pos >= 0
WINDOW listing AS (PARTITION BY listing_id)
QUALIFY row_number() OVER (listing ORDER BY seen DESC, rank_pos, is_online DESC NULLS LAST) = 1
