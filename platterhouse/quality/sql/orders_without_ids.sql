SELECT 'order_id' AS failed_column, * FROM listing_orders WHERE order_id IS NULL
UNION ALL SELECT 'listing_id', * FROM listing_orders WHERE listing_id IS NULL
