SELECT *, count(*) AS child_rows
FROM (
    SELECT 'stg_outlet', 'org_id', org_id FROM stg_outlet ANTI JOIN stg_org USING (org_id)
    UNION ALL SELECT 'stg_listing', 'outlet_id', outlet_id FROM stg_listing ANTI JOIN stg_outlet USING (outlet_id)
    UNION ALL SELECT 'stg_listing', 'platform_id', platform_id FROM stg_listing ANTI JOIN stg_platform USING (platform_id)
    UNION ALL SELECT 'stg_orders', 'listing_id', listing_id FROM stg_orders ANTI JOIN stg_listing USING (listing_id)
    UNION ALL SELECT 'stg_orders_daily', 'listing_id', listing_id FROM stg_orders_daily ANTI JOIN stg_listing USING (listing_id)
) orphans (target, column_name, missing_id)
WHERE missing_id IS NOT NULL
GROUP BY ALL
