SELECT outlet_id,
    unnest((SELECT range(min_date::TIMESTAMP, max_date::TIMESTAMP + INTERVAL 1 DAY, INTERVAL 1 HOUR) FROM data_date_range))
        AS hour_start
FROM stg_outlet
EXCEPT
SELECT outlet_id, date_trunc('hour', ts) FROM weather
