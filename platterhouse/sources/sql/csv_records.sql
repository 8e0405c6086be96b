-- The records of all feeds, with their fields as text. `kinds` has one letter per field:
-- i for an integer, d for a double, b for a boolean and t for text.
WITH layouts (feed, header, kinds) AS (VALUES
    ('platform', 'id,group,name,country', 'ittt'),
    ('org', 'id,name,timestamp', 'itt'),
    ('outlet', 'id,org_id,name,latitude,longitude,timestamp', 'iitddt'),
    ('listing', 'id,outlet_id,platform_id,timestamp', 'iiit'),
    ('orders', 'order_id,listing_id,placed_at,status', 'iitt'),
    ('orders_daily', 'date,listing_id,orders,timestamp', 'tiit'),
    ('rank', 'listing_id,date,timestamp,is_online,rank', 'ittbi'),
    ('ratings_agg', 'date,listing_id,cnt_ratings,avg_rating', 'tiid')
), split AS (
    SELECT *, [
        nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS texts
    FROM csv_lines JOIN layouts USING (feed)
    WHERE line_no <> 1 AND line <> ''
), typed AS (
    SELECT *, [
        CASE kinds[i]
            WHEN 'i' THEN if(regexp_full_match(texts[i], '[+-]?\d+'), try_cast(texts[i] AS BIGINT)::VARCHAR, NULL)
            WHEN 'd' THEN if(isfinite(try_cast(texts[i] AS DOUBLE)), (try_cast(texts[i] AS DOUBLE) + 0e0)::VARCHAR, NULL)
            WHEN 'b' THEN if(lower(texts[i]) IN ('true', 'false'), lower(texts[i]), NULL)
            ELSE texts[i]
        END FOR i IN generate_series(1, length(kinds))
    ] AS fields
    FROM split
)
SELECT feed, header, file_id, line_no, fields,
    CASE WHEN len(texts) <> length(kinds) THEN 'field_count' WHEN list_count(fields) < list_count(texts) THEN 'bad_number' END
        AS problem
FROM typed
