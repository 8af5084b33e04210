WITH windowed AS (
    SELECT *, timezone('UTC',
        time_bucket(INTERVAL 6 HOUR, timezone('UTC', polled_at)) - to_hours(unnest([0, 6, 12, 18]))
    ) AS window_start
    FROM {{sightings}}
    WHERE channel_title IS NOT NULL
)
SELECT window_start, region, channel_title, count(*) AS sightings,
    count(DISTINCT video_id) AS videos, count(*) FILTER (position <= 10) AS top10_sightings,
    min(position) AS best_position
FROM windowed
GROUP BY ALL
