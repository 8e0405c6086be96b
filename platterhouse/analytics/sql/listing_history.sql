WITH instants AS (
    SELECT DISTINCT ON (id, valid_from) id, time_text(ts) AS valid_from, outlet_id, platform_id
    FROM listings
    WHERE id IS NOT NULL AND valid_from IS NOT NULL
    ORDER BY id, valid_from, outlet_id NULLS FIRST, platform_id NULLS FIRST
), changes AS (
    SELECT * FROM instants
    QUALIFY [outlet_id, platform_id] IS DISTINCT FROM lag([outlet_id, platform_id]) OVER (PARTITION BY id ORDER BY valid_from)
), versions AS (
    SELECT id AS listing_id, row_number() OVER history AS version, outlet_id, platform_id,
        valid_from, lead(valid_from) OVER history AS valid_to
    FROM changes
    WINDOW history AS (PARTITION BY id ORDER BY valid_from)
)
SELECT versions.*, count(DISTINCT order_id) AS orders_placed
FROM versions
LEFT JOIN stg_orders o ON o.listing_id = versions.listing_id AND placed_at >= valid_from AND placed_at < ifnull(valid_to, 'infinity')
GROUP BY ALL
