WITH grains (target, day_column, id_column) AS (VALUES
    ('int_daily_orders', 'order_date', 'listing_id'), ('int_daily_ratings', 'rating_date', 'listing_id'),
    ('int_daily_rank', 'rank_date', 'listing_id'), ('int_daily_weather', 'weather_date', 'outlet_id'),
    ('daily_reporting', 'report_date', 'listing_id')
), key_counts (target, key_day, id, n) AS (
    SELECT 'int_daily_orders', order_date, listing_id, count(*) FROM int_daily_orders GROUP BY ALL
    UNION ALL SELECT 'int_daily_ratings', rating_date, listing_id, count(*) FROM int_daily_ratings GROUP BY ALL
    UNION ALL SELECT 'int_daily_rank', rank_date, listing_id, count(*) FROM int_daily_rank GROUP BY ALL
    UNION ALL SELECT 'int_daily_weather', weather_date, outlet_id, count(*) FROM int_daily_weather GROUP BY ALL
    UNION ALL SELECT 'daily_reporting', report_date, listing_id, count(*) FROM daily_reporting GROUP BY ALL
), keyed AS (
    SELECT * FROM grains LEFT JOIN key_counts USING (target)
)
SELECT target, 'unique_combination' AS check_name, day_column || ',' || id_column AS column_name,
    count(*) FILTER (n > 1) AS failures
    FROM keyed GROUP BY ALL
UNION ALL SELECT target, 'not_null', day_column, ifnull(sum(n) FILTER (key_day IS NULL), 0)::BIGINT FROM keyed GROUP BY ALL
UNION ALL SELECT target, 'not_null', id_column, ifnull(sum(n) FILTER (id IS NULL), 0)::BIGINT FROM keyed GROUP BY ALL
UNION ALL SELECT 'daily_reporting', 'not_null', 'outlet_id', count(*) FROM daily_reporting WHERE outlet_id IS NULL
UNION ALL SELECT 'daily_reporting', 'not_null', 'platform_id', count(*) FROM daily_reporting WHERE platform_id IS NULL
UNION ALL SELECT 'daily_reporting', 'accepted_range', 'completion_rate', count(*)
    FROM daily_reporting WHERE completion_rate NOT BETWEEN 0 AND 1
UNION ALL SELECT 'daily_reporting', 'accepted_range', 'cumulative_average_rating', count(*)
    FROM daily_reporting WHERE cumulative_average_rating NOT BETWEEN 0 AND 5
UNION ALL SELECT 'daily_reporting', 'valid_coordinates', 'outlet_id', count(*) FROM unlocated_outlets
UNION ALL SELECT 'daily_models', 'no_future_dates', 'date_value', count(*) FROM future_dates
