WITH RECURSIVE reached (origin, outlet_id) AS (
    SELECT outlet_id, outlet_id FROM real_places
    UNION SELECT origin, other_id FROM reached JOIN outlet_distances USING (outlet_id) WHERE km <= 0.3
)
SELECT outlet_id, area_id, count(*) OVER area AS area_outlets, count(DISTINCT org_id) OVER area AS area_orgs
FROM (SELECT outlet_id, min(origin) AS area_id FROM reached GROUP BY ALL) JOIN real_places USING (outlet_id)
WINDOW area AS (PARTITION BY area_id)
