SELECT this.rating_date, this.listing_id,
    this.rating_count AS cumulative_rating_count,
    this.average_rating AS cumulative_average_rating,
    this.rating_count - ifnull(earlier.rating_count, 0) AS daily_rating_count_delta,
    this.average_rating - earlier.average_rating AS daily_rating_delta
FROM stg_ratings_agg this
ASOF LEFT JOIN stg_ratings_agg earlier ON this.listing_id = earlier.listing_id AND this.rating_date > earlier.rating_date
