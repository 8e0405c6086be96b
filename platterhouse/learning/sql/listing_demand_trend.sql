WITH RECURSIVE steps AS (
    SELECT listing_id, report_date, actual_orders, row_number() OVER (PARTITION BY listing_id ORDER BY report_date) AS step
    FROM daily_reporting
    WHERE report_date <= DATE '2024-03-31'
), smoothed AS (
    SELECT *, actual_orders::DOUBLE AS demand_level, 0e0 AS demand_trend FROM steps WHERE step = 1
    UNION ALL
    SELECT steps.*, 0.3e0 * steps.actual_orders + 0.7e0 * (demand_level + demand_trend) AS next_level,
        0.1e0 * (next_level - demand_level) + 0.9e0 * demand_trend
    FROM smoothed JOIN steps ON steps.listing_id = smoothed.listing_id AND steps.step = smoothed.step + 1
)
SELECT * EXCLUDE (step) FROM smoothed
