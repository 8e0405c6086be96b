SELECT *
FROM (
    SELECT 'platforms' AS target, id, count(*) AS n_records, count(DISTINCT t) AS n_versions FROM platforms t GROUP BY ALL
    UNION ALL SELECT 'orgs', id, count(*), count(DISTINCT t) FROM orgs t GROUP BY ALL
    UNION ALL SELECT 'outlets', id, count(*), count(DISTINCT t) FROM outlets t GROUP BY ALL
    UNION ALL SELECT 'listings', id, count(*), count(DISTINCT t) FROM listings t GROUP BY ALL
    UNION ALL SELECT 'listing_orders', order_id, count(*), count(DISTINCT t) FROM listing_orders t GROUP BY ALL
)
WHERE id IS NOT NULL AND n_records > 1
