SELECT * FROM weather
UNION ALL BY NAME
SELECT * FROM weather_flatten
WHERE outlet_id IN (SELECT outlet_id FROM outlets_geocoded)
    AND ts::DATE BETWEEN (SELECT min_date::DATE FROM data_date_range) AND (SELECT max_date::DATE FROM data_date_range)
