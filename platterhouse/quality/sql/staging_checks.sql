SELECT target, 'not_null' AS check_name, column_name, failures
FROM (
    SELECT 'stg_platform' AS target, count(*) - count(platform_id) AS platform_id FROM stg_platform
    UNION ALL BY NAME SELECT 'stg_org' AS target, count(*) - count(org_id) AS org_id FROM stg_org
    UNION ALL BY NAME SELECT 'stg_outlet' AS target, count(*) - count(COLUMNS('_id$|itude$')) FROM stg_outlet
    UNION ALL BY NAME SELECT 'stg_listing' AS target, count(*) - count(COLUMNS('_id$')) FROM stg_listing
    UNION ALL BY NAME SELECT 'stg_orders' AS target, count(*) - count(COLUMNS('_id$')) FROM stg_orders
    UNION ALL BY NAME SELECT 'stg_orders_daily' AS target, count(*) - count(COLUMNS('_id$|_date$')) FROM stg_orders_daily
    UNION ALL BY NAME SELECT 'stg_ratings_agg' AS target, count(*) - count(average_rating) AS average_rating FROM stg_ratings_agg
) UNPIVOT (failures FOR column_name IN (COLUMNS(* EXCLUDE target)))
UNION ALL SELECT 'stg_platform', 'unique', 'platform_id', count(*)
    FROM (SELECT platform_id FROM stg_platform GROUP BY ALL HAVING count(*) > 1)
UNION ALL SELECT 'stg_org', 'unique', 'org_id', count(*) FROM (SELECT org_id FROM stg_org GROUP BY ALL HAVING count(*) > 1)
UNION ALL SELECT 'stg_outlet', 'unique', 'outlet_id', count(*)
    FROM (SELECT outlet_id FROM stg_outlet GROUP BY ALL HAVING count(*) > 1)
UNION ALL SELECT 'stg_listing', 'unique', 'listing_id', count(*)
    FROM (SELECT listing_id FROM stg_listing GROUP BY ALL HAVING count(*) > 1)
UNION ALL SELECT 'stg_orders', 'unique', 'order_id', count(*)
    FROM (SELECT order_id FROM stg_orders GROUP BY ALL HAVING count(*) > 1)
UNION ALL SELECT target, 'relationships', column_name, ifnull(sum(child_rows), 0)::BIGINT
    FROM (VALUES
        ('stg_outlet', 'org_id'), ('stg_listing', 'outlet_id'), ('stg_listing', 'platform_id'),
        ('stg_orders', 'listing_id'), ('stg_orders_daily', 'listing_id')
    ) links (target, column_name)
    LEFT JOIN missing_parents USING (target, column_name)
    GROUP BY target, column_name
UNION ALL SELECT 'stg_orders', 'accepted_values', 'status', count(*) FROM unknown_statuses
UNION ALL SELECT 'stg_outlet', 'accepted_range', 'latitude', count(*) FROM stg_outlet WHERE abs(latitude) > 90
UNION ALL SELECT 'stg_outlet', 'accepted_range', 'longitude', count(*) FROM stg_outlet WHERE abs(longitude) > 180
UNION ALL SELECT 'stg_orders_daily', 'accepted_range', 'daily_orders', count(*) FROM stg_orders_daily WHERE daily_orders < 0
UNION ALL SELECT 'stg_ratings_agg', 'accepted_range', 'average_rating', count(*)
    FROM stg_ratings_agg WHERE average_rating NOT BETWEEN 0 AND 5
