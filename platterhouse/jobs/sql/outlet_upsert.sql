WITH delivered AS (
    SELECT DISTINCT ON (id)
        id AS outlet_id, org_id, stripped(name) AS outlet_name, latitude, longitude, time_text(ts) AS created_at
    FROM csv_outlet_import
    WHERE id IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
    ORDER BY id, created_at DESC NULLS LAST, name NULLS FIRST, org_id NULLS FIRST, latitude, longitude
), contenders AS (
    SELECT *, count(*) OVER (PARTITION BY outlet_id) = 2 AS contested
    FROM (SELECT *, false AS is_new FROM stg_outlet UNION ALL SELECT *, true FROM delivered)
)
SELECT DISTINCT ON (outlet_id) * EXCLUDE (is_new, contested),
    if(is_new, if(contested, 'update', 'insert'), if(contested, 'stale', 'untouched')) AS action
FROM contenders
ORDER BY outlet_id, created_at DESC NULLS LAST, is_new
