SELECT model, raw_rows, raw_rows - keyed AS missing_key, keyed - sound AS invalid_value,
    sound - row_count AS superseded, row_count AS kept
FROM (
    SELECT 'stg_listing', count(*), count(id), count(id) FROM listings
    UNION ALL SELECT 'stg_org', count(*), count(id), count(id) FROM orgs
    UNION ALL SELECT 'stg_platform', count(*), count(id), count(id) FROM platforms
    UNION ALL SELECT 'stg_outlet', count(*), count(id), count(id) FILTER (abs(latitude) <= 90 AND abs(longitude) <= 180)
        FROM outlets
    UNION ALL SELECT 'stg_orders', count(*), count(id), count(id)
        FROM (SELECT if(order_id IS NULL, NULL, listing_id) AS id FROM listing_orders)
    UNION ALL SELECT 'stg_weather', count(*), count(id), count(id) FROM (SELECT if(ts IS NULL, NULL, outlet_id) AS id FROM weather)
    UNION ALL SELECT 'stg_orders_daily', count(*), count(id), count(id)
        FROM (SELECT if(day_text(dt) IS NULL, NULL, listing_id) AS id FROM orders_daily)
    UNION ALL SELECT 'stg_rank', count(*), count(id), count(id) FILTER (rank_pos >= 0)
        FROM (SELECT *, if(day_text(dt) IS NULL, NULL, listing_id) AS id FROM rank_snapshots)
    UNION ALL SELECT 'stg_ratings_agg', count(*), count(id), count(id) FILTER (cnt_ratings >= 0 AND avg_rating BETWEEN 0 AND 5)
        FROM (SELECT *, if(day_text(dt) IS NULL, NULL, listing_id) AS id FROM ratings_agg)
) tallies (model, raw_rows, keyed, sound)
JOIN warehouse_build USING (model)
