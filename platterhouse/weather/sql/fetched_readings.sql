SELECT outlet_id, unnest(instants) AS ts, fetched_at, unnest(temperatures)::DOUBLE AS temperature_2m,
    unnest(humidities)::DOUBLE AS relative_humidity_2m, unnest(winds)::DOUBLE AS wind_speed_10m
FROM parsed_answers
WHERE outcome = 'ok'
