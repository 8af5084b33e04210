SELECT video_id, region, trending_date, title, views, source, source_id, position, observed_at,
    raw_date, 'negative_views' AS reason
FROM {{winning_observations}}
WHERE views < 0
UNION
SELECT video_id, region, trending_date, title, views, source, source_id, position, observed_at,
    raw_date, 'invalid_date'
FROM {{typed_observations}}
WHERE video_id IS NOT NULL AND trending_date IS NULL
