SELECT video_id, milestone, polled_at AS reached_at, region, views
FROM (
    SELECT *, unnest([100000, 1000000, 10000000, 100000000])::BIGINT AS milestone FROM {{sightings}}
)
WHERE views >= milestone
QUALIFY row_number() OVER (PARTITION BY video_id, milestone ORDER BY polled_at, response_id) = 1
