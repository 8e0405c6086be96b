SELECT DISTINCT ON (id) id AS org_id, stripped(name) AS org_name, time_text(ts) AS created_at
FROM orgs
WHERE id IS NOT NULL
ORDER BY id, created_at DESC NULLS LAST, name NULLS FIRST
