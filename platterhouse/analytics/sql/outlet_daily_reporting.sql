SELECT report_date, outlet_id, count(*) AS listings, count(*) FILTER (was_online) AS online_listings,
    sum(COLUMNS('^(actual|completed|cancelled)_orders$'))::BIGINT,
    sum(cumulative_average_rating * cumulative_rating_count) / nullif(sum(cumulative_rating_count), 0) AS avg_rating,
    min(best_rank_of_day) AS best_rank, min(avg_temperature) AS avg_temperature, min(avg_wind_speed) AS avg_wind_speed
FROM daily_reporting
WHERE outlet_id IS NOT NULL
GROUP BY report_date, outlet_id
