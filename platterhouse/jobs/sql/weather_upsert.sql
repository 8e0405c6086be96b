SELECT outlet_id, ts, temperature_2m, relative_humidity_2m, wind_speed_10m,
    CASE
        WHEN fetched_at IS NULL THEN 'keep'
        WHEN bool_or(fetched_at IS NULL) OVER (PARTITION BY outlet_id, ts) THEN 'update'
        ELSE 'insert'
    END AS action
FROM (SELECT * FROM weather UNION ALL BY NAME SELECT * FROM fetched_readings)
QUALIFY 1 = row_number() OVER (
    PARTITION BY outlet_id, ts ORDER BY fetched_at DESC, temperature_2m DESC, relative_humidity_2m DESC, wind_speed_10m DESC
)
