-- The ranks whose quantiles approx_rank_quantiles estimates.
SELECT platform_id, rank_date, list(rank) AS ranks FROM stg_rank LEFT JOIN stg_listing USING (listing_id) GROUP BY ALL
