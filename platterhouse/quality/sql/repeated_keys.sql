SELECT *, count(*) AS n_records
FROM (
    SELECT 'rank_snapshots', listing_id, day_text(dt), time_text(ts) FROM rank_snapshots
    UNION ALL SELECT 'orders_daily', listing_id, day_text(dt), NULL FROM orders_daily
    UNION ALL SELECT 'ratings_agg', listing_id, day_text(dt), NULL FROM ratings_agg
    UNION ALL SELECT 'weather', outlet_id, NULL, ts FROM weather
) keyed (target, entity_id, key_day, key_time)
GROUP BY ALL
HAVING n_records > 1
