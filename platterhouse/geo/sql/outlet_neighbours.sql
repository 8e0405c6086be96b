SELECT outlet_id, count(other_id) AS neighbours, count(other_id) FILTER ((org_id = other_org) IS NOT TRUE) AS rivals,
    first(other_id ORDER BY mm, other_id) AS nearest_id, first(km ORDER BY mm, other_id) AS nearest_km
FROM real_places LEFT JOIN (SELECT * FROM outlet_distances WHERE km <= 1) USING (outlet_id)
GROUP BY ALL
