SELECT DISTINCT ON (rating_date, listing_id)
    day_text(dt) AS rating_date, listing_id, cnt_ratings AS rating_count, avg_rating AS average_rating
FROM ratings_agg
WHERE listing_id IS NOT NULL AND rating_date IS NOT NULL AND cnt_ratings >= 0 AND avg_rating BETWEEN 0 AND 5
ORDER BY rating_date, listing_id, cnt_ratings DESC, avg_rating DESC
