-- Wind is first cleared of what temperature explains, which turns the fit into two simple regressions.
WITH observed AS (
    SELECT outlet_id, report_date, min(avg_temperature) AS t, min(avg_wind_speed) AS w, sum(actual_orders)::DOUBLE AS y
    FROM daily_reporting
    WHERE avg_temperature IS NOT NULL AND avg_wind_speed IS NOT NULL
    GROUP BY ALL
), fits AS (
    SELECT outlet_id, count(*) AS n_days,
        max(t) - min(t) > 1e-10 AND max(w) - min(w) > 1e-10 AND corr(t, w) ^ 2 <= 0.999999 AS determined,
        if(determined, regr_slope(y, own_wind), NULL) AS per_kmh,
        regr_slope(y, t) - per_kmh * regr_slope(w, t) AS per_degree,
        avg(y) - per_degree * avg(t) - per_kmh * avg(w) AS intercept,
        if(determined AND min(y) < max(y), corr(y, t) ^ 2 + corr(y, own_wind) ^ 2, NULL) AS r_squared
    FROM (SELECT *, w - t * ifnull(nullif(regr_slope(w, t) OVER (PARTITION BY outlet_id), 'NaN'), 0) AS own_wind FROM observed)
    GROUP BY outlet_id
)
SELECT outlet_id, n_days, intercept, per_degree, per_kmh, r_squared FROM fits WHERE n_days >= 10
