SELECT report_date, grid.listing_id, rating_count, average_rating, report_date - rating_date AS age_days,
    if(average_rating >= 4.2e0, 'High', if(average_rating >= 3.5e0, 'Medium', 'Low')) AS rating_tier
FROM listing_dates grid
ASOF LEFT JOIN stg_ratings_agg rated ON grid.listing_id = rated.listing_id AND report_date >= rating_date
