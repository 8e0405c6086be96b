SELECT target, column_name, entity_id, bad_value, if(bad_value < low, 'below', 'above') AS side
FROM (
    SELECT 'outlets', 'latitude', id, latitude, -90, 90 FROM outlets
    UNION ALL SELECT 'outlets', 'longitude', id, longitude, -180, 180 FROM outlets
    UNION ALL SELECT 'ratings_agg', 'avg_rating', listing_id, avg_rating, 0, 5 FROM ratings_agg
    UNION ALL SELECT 'ratings_agg', 'cnt_ratings', listing_id, cnt_ratings, 0, NULL FROM ratings_agg
    UNION ALL SELECT 'orders_daily', 'cnt_orders', listing_id, cnt_orders, 0, NULL FROM orders_daily
    UNION ALL SELECT 'rank_snapshots', 'rank_pos', listing_id, rank_pos, 0, NULL FROM rank_snapshots
) bounded (target, column_name, entity_id, bad_value, low, high)
WHERE bad_value < low OR bad_value > high
