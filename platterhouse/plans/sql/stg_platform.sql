SELECT id AS platform_id, stripped(grp) AS platform_group, stripped(name) AS platform_name,
    upper(stripped(country)) AS country_code
FROM platforms
WHERE id IS NOT NULL
