SELECT target, column_name, total - filled AS null_rows, filled - valid_rows AS malformed_rows, valid_rows, earliest, latest,
    malformed_rows = 0 OR column_name = 'placed_at' AS passed
FROM (
    SELECT 'orgs', 'ts', count(*), count(ts), count(t), min(t), max(t) FROM (SELECT ts, time_text(ts) AS t FROM orgs)
    UNION ALL SELECT 'outlets', 'ts', count(*), count(ts), count(t), min(t), max(t)
        FROM (SELECT ts, time_text(ts) AS t FROM outlets)
    UNION ALL SELECT 'listings', 'ts', count(*), count(ts), count(t), min(t), max(t)
        FROM (SELECT ts, time_text(ts) AS t FROM listings)
    UNION ALL SELECT 'orders_daily', 'ts', count(*), count(ts), count(t), min(t), max(t)
        FROM (SELECT ts, time_text(ts) AS t FROM orders_daily)
    UNION ALL SELECT 'rank_snapshots', 'ts', count(*), count(ts), count(t), min(t), max(t)
        FROM (SELECT ts, time_text(ts) AS t FROM rank_snapshots)
    UNION ALL SELECT 'listing_orders', 'placed_at', count(*), count(placed_at), count(t), min(t), max(t)
        FROM (SELECT placed_at, time_text(placed_at) AS t FROM listing_orders)
    UNION ALL SELECT 'orders_daily', 'dt', count(*), count(dt), count(t), min(t), max(t)
        FROM (SELECT dt, day_text(dt) AS t FROM orders_daily)
    UNION ALL SELECT 'rank_snapshots', 'dt', count(*), count(dt), count(t), min(t), max(t)
        FROM (SELECT dt, day_text(dt) AS t FROM rank_snapshots)
    UNION ALL SELECT 'ratings_agg', 'dt', count(*), count(dt), count(t), min(t), max(t)
        FROM (SELECT dt, day_text(dt) AS t FROM ratings_agg)
) profiles (target, column_name, total, filled, valid_rows, earliest, latest)
