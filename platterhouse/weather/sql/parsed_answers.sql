WITH unpacked AS (
    SELECT *,
        json_extract_string(answer, '$.hourly.time[*]') AS times,
        json_extract(answer, '$.hourly.temperature_2m[*]')[:len(times)] AS temperatures,
        json_extract(answer, '$.hourly.relative_humidity_2m[*]')[:len(times)] AS humidities,
        json_extract(answer, '$.hourly.wind_speed_10m[*]')[:len(times)] AS winds,
        [
            if(regexp_full_match(t, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d'), try_strptime(t, '%Y-%m-%dT%H:%M'), NULL)
            FOR t IN times
        ] AS instants
    FROM (SELECT *, if(json_valid(payload), payload, 'null') AS answer FROM weather_responses)
)
SELECT outlet_id, fetched_at, instants, temperatures, humidities, winds,
    CASE
        WHEN outlet_id IS NULL THEN 'no_outlet'
        WHEN ifnull(http_status, 400) >= 400 THEN 'request_failed'
        WHEN json_type(answer) <> 'OBJECT' THEN 'bad_json'
        WHEN len(times) = 0 THEN 'no_hours'
        WHEN least(len(temperatures), len(humidities), len(winds)) < len(times) THEN 'short_list'
        WHEN list_count(instants) < len(times) THEN 'bad_value'
        WHEN list_has_any([json_type(v) FOR v IN temperatures || humidities || winds], ['VARCHAR', 'BOOLEAN', 'ARRAY', 'OBJECT'])
            THEN 'bad_value'
        ELSE 'ok'
    END AS outcome
FROM unpacked
