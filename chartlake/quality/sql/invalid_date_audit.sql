SELECT source, region, raw_date, count(*) AS observations, count(DISTINCT video_id) AS videos,
    min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
FROM {{typed_observations}}
WHERE video_id IS NOT NULL AND trending_date IS NULL
GROUP BY ALL
