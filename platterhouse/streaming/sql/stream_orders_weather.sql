SELECT placed.*, ts AS weather_ts, temperature_2m, wind_speed_10m
FROM (SELECT DISTINCT order_id, listing_id, placed_at, outlet_id FROM timed_orders LEFT JOIN stg_listing USING (listing_id)) placed
LEFT JOIN (SELECT DISTINCT outlet_id, ts, temperature_2m, wind_speed_10m FROM weather) measured
    ON measured.outlet_id = placed.outlet_id AND date_trunc('hour', ts) = date_trunc('hour', placed_at)
