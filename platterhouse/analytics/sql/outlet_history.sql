WITH instants AS (
    SELECT DISTINCT ON (id, valid_from)
        id, time_text(ts) AS valid_from, struct_pack(org_id, outlet_name := stripped(name), latitude, longitude) AS state
    FROM outlets
    WHERE id IS NOT NULL AND valid_from IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
    ORDER BY id, valid_from, name NULLS FIRST, org_id NULLS FIRST, latitude, longitude
), changes AS (
    SELECT * FROM instants QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY valid_from)
)
SELECT id AS outlet_id, row_number() OVER history AS version, state.*, valid_from, lead(valid_from) OVER history AS valid_to
FROM changes
WINDOW history AS (PARTITION BY id ORDER BY valid_from)
