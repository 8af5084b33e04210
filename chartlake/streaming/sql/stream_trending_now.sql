WITH clocks AS (
    SELECT lower(trim(region, ' ')) AS region, max(polled_at) AS clock FROM raw_responses GROUP BY 1
)
SELECT region, video_id, polled_at AS last_seen, position AS chart_position, title, channel_title,
    views
FROM {{sightings}}
JOIN clocks USING (region)
WHERE polled_at > clock - INTERVAL 24 HOUR
QUALIFY row_number() OVER (
    PARTITION BY region, video_id ORDER BY polled_at DESC, response_id DESC
) = 1
