SELECT video_id, region, trending_date, title, channel_title, category_id, publish_time, tags,
    views, likes, dislikes, comment_count, thumbnail_link, comments_disabled, ratings_disabled,
    video_error_or_removed, description, like_ratio, engagement_rate
FROM {{winning_observations}}
WHERE views >= 0
