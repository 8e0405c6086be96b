WITH watched (feed, place, target, column_name) AS (VALUES
    ('orders', 4, 'listing_orders', 'status'),
    ('orders_daily', 3, 'orders_daily', 'cnt_orders'),
    ('rank', 4, 'rank_snapshots', 'is_online'),
    ('rank', 5, 'rank_snapshots', 'rank_pos'),
    ('ratings_agg', 3, 'ratings_agg', 'cnt_ratings'),
    ('ratings_agg', 4, 'ratings_agg', 'avg_rating')
), texts (column_name, is_stored, text) AS (
    SELECT column_name, false, fields[place] FROM csv_records JOIN watched USING (feed) WHERE problem IS NULL
    UNION ALL SELECT 'status', true, status FROM listing_orders
    UNION ALL SELECT 'cnt_orders', true, cnt_orders::VARCHAR FROM orders_daily
    UNION ALL SELECT 'is_online', true, is_online::VARCHAR FROM rank_snapshots
    UNION ALL SELECT 'rank_pos', true, rank_pos::VARCHAR FROM rank_snapshots
    UNION ALL SELECT 'cnt_ratings', true, cnt_ratings::VARCHAR FROM ratings_agg
    UNION ALL SELECT 'avg_rating', true, avg_rating::VARCHAR FROM ratings_agg
), numbers AS (
    SELECT column_name, is_stored, try_cast(text AS DOUBLE) AS number
    FROM texts
    WHERE column_name NOT IN ('status', 'is_online')
), deciles AS (
    SELECT column_name, k, min(number) AS decile
    FROM (
        SELECT *, count(*) OVER (PARTITION BY column_name ORDER BY number) AS reached,
            count(*) OVER (PARTITION BY column_name) AS total
        FROM numbers
        WHERE is_stored AND number IS NOT NULL
    ) JOIN range(1, 10) tenths (k) ON 10 * reached >= k * total
    GROUP BY ALL
), binned (column_name, is_stored, bin) AS (
    SELECT column_name, is_stored, lower(stripped(text)) FROM texts WHERE column_name IN ('status', 'is_online')
    UNION ALL
    SELECT column_name, is_stored, if(number IS NULL, NULL, (
        SELECT count(*)::VARCHAR FROM deciles WHERE deciles.column_name = numbers.column_name AND decile < number
    ))
    FROM numbers
), shares AS (
    SELECT *, n_stored / nullif(sum(n_stored) OVER (PARTITION BY column_name), 0)
        - n_delivered / nullif(sum(n_delivered) OVER (PARTITION BY column_name), 0) AS difference
    FROM (
        SELECT column_name, bin, count(*) FILTER (is_stored) AS n_stored, count(*) FILTER (NOT is_stored) AS n_delivered
        FROM binned
        GROUP BY ALL
    )
)
SELECT target, column_name, ifnull(sum(n_stored), 0)::BIGINT AS stored_rows,
    ifnull(sum(n_delivered), 0)::BIGINT AS delivered_rows, sum(abs(difference)) / 2 AS drift
FROM watched LEFT JOIN shares USING (column_name)
GROUP BY ALL
