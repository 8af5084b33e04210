SELECT video_id, region, coalesce(dotted_day, iso_day) AS trending_date, title, channel_title,
    category_id, publish_time, tags, views, likes, dislikes, comment_count, thumbnail_link,
    comments_disabled, ratings_disabled, video_error_or_removed, description, like_ratio,
    engagement_rate
FROM {{cleaned_observations}}
WHERE source = 'flat' AND raw_region IN ('ca', 'gb', 'us', 'in')
QUALIFY row_number() OVER (
    PARTITION BY video_id, region, coalesce(dotted_day, iso_day) ORDER BY standing DESC
) = 1
