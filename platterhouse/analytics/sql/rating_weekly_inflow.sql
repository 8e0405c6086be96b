WITH closing AS (
    SELECT listing_id, date_trunc('week', rating_date)::DATE AS week_start,
        arg_max(rating_count, rating_date) AS n, arg_max(rating_count * average_rating, rating_date) AS stars
    FROM stg_ratings_agg
    GROUP BY ALL
)
SELECT this.listing_id, this.week_start, this.n - earlier.n AS new_ratings, new_ratings < 0 AS count_fell,
    if(new_ratings > 0, (this.stars - earlier.stars) / new_ratings, NULL) AS new_mean
FROM closing this ASOF JOIN closing earlier ON this.listing_id = earlier.listing_id AND this.week_start > earlier.week_start
