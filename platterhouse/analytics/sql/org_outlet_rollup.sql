SELECT CASE grouping(org_id, outlet_id) WHEN 0 THEN 'outlet' WHEN 1 THEN 'org' ELSE 'total' END AS level, org_id, outlet_id,
    count(DISTINCT listing_id) AS listings, count(*) AS listing_days,
    sum(COLUMNS('^(actual|completed|cancelled)_orders$'))::BIGINT,
    sum(completed_orders) / nullif(sum(actual_orders), 0) AS completion_rate
FROM daily_reporting
GROUP BY ROLLUP (org_id, outlet_id)
HAVING listing_days > 0
