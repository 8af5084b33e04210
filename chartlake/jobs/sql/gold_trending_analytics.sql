SELECT region, trending_date, count(*) AS total_videos, sum(views)::BIGINT AS total_views,
    sum(likes)::BIGINT AS total_likes, sum(dislikes)::BIGINT AS total_dislikes,
    sum(comment_count)::BIGINT AS total_comments, avg(views) AS avg_views_per_video,
    avg(like_ratio) AS avg_like_ratio, avg(engagement_rate) AS avg_engagement_rate,
    max(views) AS max_views, count(DISTINCT channel_title) AS unique_channels,
    count(DISTINCT category_id) AS unique_categories
FROM {{enriched_rows}}
GROUP BY ALL
