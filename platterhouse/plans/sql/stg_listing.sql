SELECT DISTINCT ON (id) id AS listing_id, outlet_id, platform_id, time_text(ts) AS created_at
FROM listings
WHERE id IS NOT NULL
ORDER BY id, created_at DESC NULLS LAST, outlet_id NULLS FIRST, platform_id NULLS FIRST
