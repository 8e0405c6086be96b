WITH moves AS (
    SELECT platform_id, listing_id, this.rank_date, earlier.min_daily_rank AS previous_rank, this.min_daily_rank AS best_rank,
        if(best_rank < previous_rank, 'up', 'down') AS direction
    FROM int_daily_rank this JOIN int_daily_rank earlier USING (listing_id) JOIN stg_listing USING (listing_id)
    WHERE earlier.rank_date = this.rank_date - 1 AND platform_id IS NOT NULL AND best_rank <> previous_rank
)
SELECT platform_id, rank_date, direction,
    row_number() OVER (
        PARTITION BY platform_id, rank_date, direction ORDER BY abs(best_rank - previous_rank) DESC, listing_id
    ) AS place,
    listing_id, previous_rank, best_rank
FROM moves
QUALIFY place <= 5
