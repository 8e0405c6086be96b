SELECT DISTINCT ON (id)
    id AS outlet_id, org_id, stripped(name) AS outlet_name, latitude, longitude, time_text(ts) AS created_at
FROM outlets
WHERE id IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
ORDER BY id, created_at DESC NULLS LAST, name NULLS FIRST, org_id NULLS FIRST, latitude, longitude
