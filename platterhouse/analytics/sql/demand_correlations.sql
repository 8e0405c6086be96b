SELECT platform_id, factor, count(x) AS n_rows,
    if(max(x) - min(x) > 1e-10 AND isfinite(corr(x, actual_orders)), corr(x, actual_orders), NULL) AS correlation
FROM daily_reporting UNPIVOT INCLUDE NULLS (
    x FOR factor IN (avg_daily_rank, cumulative_average_rating, online_percentage, avg_temperature, avg_wind_speed, avg_humidity)
)
WHERE platform_id IS NOT NULL
GROUP BY platform_id, factor
