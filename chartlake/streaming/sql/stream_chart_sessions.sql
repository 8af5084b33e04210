WITH steps AS (
    SELECT *, epoch_us(polled_at)
        - epoch_us(lag(polled_at) OVER (PARTITION BY video_id, region ORDER BY polled_at)) AS silence
    FROM {{sightings}}
),
numbered AS (
    SELECT *, count(*) FILTER (silence > 9 * 3600000000)
        OVER (PARTITION BY video_id, region ORDER BY polled_at) AS stay
    FROM steps
)
SELECT video_id, region, min(polled_at) AS first_seen, max(polled_at) AS last_seen,
    count(*) AS sightings, min(position) AS best_position
FROM numbered
GROUP BY video_id, region, stay
