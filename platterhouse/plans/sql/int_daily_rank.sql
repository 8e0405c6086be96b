SELECT rank_date, listing_id,
    avg(rank) AS avg_daily_rank, min(rank) AS min_daily_rank, max(rank) AS max_daily_rank,
    count(*) AS rank_snapshot_count,
    count(*) FILTER (is_online) AS online_snapshot_count,
    count(*) FILTER (NOT is_online) AS offline_snapshot_count,
    online_snapshot_count > 0 AS was_online_any_time
FROM stg_rank
GROUP BY rank_date, listing_id
