SELECT video_id, region, DATE '2024-05-01' AS trending_date, title, channel_title, category_id,
    publish_time, coalesce(array_to_string(item_tags, ', '), '') AS tags, views, likes, dislikes,
    comment_count, item_thumbnail AS thumbnail_link, comments_disabled, ratings_disabled,
    video_error_or_removed, description, like_ratio, engagement_rate
FROM {{cleaned_observations}}
WHERE source = 'nested' AND raw_region IN ('ca', 'gb', 'us', 'in')
QUALIFY row_number() OVER (PARTITION BY video_id, region ORDER BY standing DESC) = 1
