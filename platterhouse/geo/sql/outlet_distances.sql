-- The haversine distance of every two outlets that lie within 0.1 degrees of latitude, about 11 km.
SELECT a.outlet_id, b.outlet_id AS other_id, b.org_id AS other_org, a.outlet_name, b.outlet_name AS other_name,
    2 * 6371 * asin(least(1, sqrt(
        sin(radians(a.latitude - b.latitude) / 2) ^ 2
        + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(a.longitude - b.longitude) / 2) ^ 2
    ))) AS km,
    round(km * 1e6) AS mm
FROM real_places a JOIN real_places b ON b.latitude BETWEEN a.latitude - 0.1 AND a.latitude + 0.1
WHERE a.outlet_id <> b.outlet_id
