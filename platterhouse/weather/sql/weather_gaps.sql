SELECT outlet_id, min(hour_start) AS gap_start, max(hour_start) AS gap_end, count(*) AS missing_hours
FROM (SELECT *, hour_start - to_hours(row_number() OVER (PARTITION BY outlet_id ORDER BY hour_start)) AS run FROM absent_hours)
GROUP BY outlet_id, run
