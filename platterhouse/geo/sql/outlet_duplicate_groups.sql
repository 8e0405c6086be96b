-- DuckDB counts edits in bytes, so the letters of each pair of names are first mapped to single bytes.
WITH RECURSIVE spelled AS (
    SELECT outlet_id, other_id, split(lower(outlet_name), '') AS a, split(lower(other_name), '') AS b,
        list_distinct(a || b) AS letters
    FROM outlet_distances
    WHERE km <= 0.1 AND outlet_name <> '' AND other_name <> ''
), matches AS (
    SELECT outlet_id, other_id FROM spelled
    WHERE 2 >= levenshtein(
        array_to_string([chr(list_position(letters, c)) FOR c IN a], ''),
        array_to_string([chr(list_position(letters, c)) FOR c IN b], '')
    )
), reached (origin, outlet_id) AS (
    SELECT outlet_id, outlet_id FROM stg_outlet
    UNION SELECT origin, other_id FROM reached JOIN matches USING (outlet_id)
)
SELECT *, count(*) OVER (PARTITION BY survivor_id) AS group_size
FROM (SELECT outlet_id, min(origin) AS survivor_id FROM reached GROUP BY ALL)
