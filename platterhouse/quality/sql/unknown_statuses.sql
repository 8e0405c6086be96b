SELECT status, count(*) AS n_records
FROM stg_orders
WHERE status NOT IN ('completed', 'cancelled', 'pending', 'processing')
GROUP BY ALL
