WITH instants AS (
    SELECT listing_id, snapshot_at, bool_or(is_online) AS online
    FROM stg_rank WHERE snapshot_at IS NOT NULL AND is_online IS NOT NULL GROUP BY ALL
), stretches AS (
    SELECT *, date_sub('microsecond', snapshot_at, lead(snapshot_at, 1, snapshot_at) OVER history) AS lasted,
        lag(online, 1, true) OVER history AND NOT online AS went_down
    FROM instants
    WINDOW history AS (PARTITION BY listing_id ORDER BY snapshot_at)
)
SELECT listing_id, count(*) AS crawls, count(*) FILTER (went_down) AS outages,
    sum(if(online, lasted, 0)) / 1e6 AS seconds_online, sum(if(online, 0, lasted)) / 1e6 AS seconds_offline,
    seconds_online / nullif(sum(lasted) / 1e6, 0) AS uptime
FROM stretches
GROUP BY listing_id
