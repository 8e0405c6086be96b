SELECT order_date, listing_id, daily_orders AS reported, ifnull(placed, 0) AS recounted,
    recounted - ifnull(reported, 0) AS difference,
    CASE
        WHEN reported IS NULL THEN 'not_reported' WHEN recounted = 0 THEN 'no_orders'
        WHEN difference > 0 THEN 'under_reported' ELSE 'over_reported'
    END AS kind
FROM stg_orders_daily FULL JOIN recounted_orders USING (order_date, listing_id)
WHERE difference <> 0
