SELECT region, trending_date, count(*) AS total_videos, sum(views)::BIGINT AS total_views,
    sum(likes)::BIGINT AS total_likes, sum(comment_count)::BIGINT AS total_comments,
    max(views) AS max_views, count(DISTINCT channel_title) AS unique_channels
FROM {{current_rows}}
GROUP BY ALL
