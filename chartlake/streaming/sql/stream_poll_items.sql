SELECT DISTINCT source_id AS response_id, position AS chart_position, region,
    observed_at AS polled_at, video_id, channel_title, category_id, views, likes, comment_count
FROM {{typed_observations}}
WHERE source = 'nested'
