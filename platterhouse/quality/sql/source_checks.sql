SELECT target, 'not_null' AS check_name, column_name, failures
FROM (
    SELECT 'platforms' AS target, count(*) - count(id) AS id FROM platforms
    UNION ALL BY NAME SELECT 'orgs' AS target, count(*) - count(id) AS id FROM orgs
    UNION ALL BY NAME SELECT 'listings' AS target, count(*) - count(id) AS id FROM listings
    UNION ALL BY NAME SELECT 'outlets' AS target, count(*) - count(COLUMNS(['id', 'org_id'])) FROM outlets
    UNION ALL BY NAME SELECT 'listing_orders' AS target, count(*) - count(COLUMNS(['order_id', 'listing_id'])) FROM listing_orders
    UNION ALL BY NAME SELECT 'orders_daily' AS target, count(*) - count(COLUMNS(['dt', 'listing_id'])) FROM orders_daily
    UNION ALL BY NAME SELECT 'rank_snapshots' AS target, count(*) - count(COLUMNS(['dt', 'listing_id'])) FROM rank_snapshots
    UNION ALL BY NAME SELECT 'ratings_agg' AS target, count(*) - count(COLUMNS(['dt', 'listing_id'])) FROM ratings_agg
    UNION ALL BY NAME SELECT 'weather' AS target, count(*) - count(COLUMNS(['outlet_id', 'ts'])) FROM weather
) UNPIVOT (failures FOR column_name IN (COLUMNS(* EXCLUDE target)))
UNION ALL
SELECT target, 'unique', if(target = 'listing_orders', 'order_id', 'id'), count(id)
FROM unnest(['platforms', 'orgs', 'listings', 'outlets', 'listing_orders']) checked (target)
LEFT JOIN repeated_ids USING (target)
GROUP BY target
