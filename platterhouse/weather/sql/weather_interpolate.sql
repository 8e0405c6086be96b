WITH known AS (
    SELECT outlet_id, date_trunc('hour', ts) AS known_at, avg(temperature_2m) AS degrees
    FROM weather WHERE temperature_2m IS NOT NULL GROUP BY ALL
), wanted AS (
    SELECT outlet_id, unnest(generate_series(min(known_at), max(known_at), INTERVAL 1 HOUR)) AS hour_start
    FROM known GROUP BY outlet_id
), framed AS (
    SELECT wanted.*, a.degrees, b.degrees - a.degrees AS rise,
        date_diff('hour', a.known_at, hour_start) AS step, date_diff('hour', a.known_at, b.known_at) AS span
    FROM wanted
    ASOF JOIN known a ON wanted.outlet_id = a.outlet_id AND hour_start >= a.known_at
    ASOF JOIN known b ON wanted.outlet_id = b.outlet_id AND hour_start <= b.known_at
)
SELECT outlet_id, hour_start, if(span = 0, degrees, degrees + rise * step / span) AS temperature,
    greatest(span - 1, 0) AS gap_hours
FROM framed
