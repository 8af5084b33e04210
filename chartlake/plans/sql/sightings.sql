-- Each video once per response, at its first position.
SELECT source_id AS response_id, video_id, region, observed_at AS polled_at, position, title,
    channel_title, category_id, views
FROM {{typed_observations}}
WHERE source = 'nested' AND video_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source_id, video_id ORDER BY position) = 1
