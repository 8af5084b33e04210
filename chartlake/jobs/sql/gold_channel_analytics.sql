SELECT region, channel_title, count(DISTINCT video_id) AS total_videos,
    sum(views)::BIGINT AS total_views, sum(likes)::BIGINT AS total_likes,
    sum(comment_count)::BIGINT AS total_comments, avg(views) AS avg_views_per_video,
    avg(engagement_rate) AS avg_engagement_rate, max(views) AS peak_views,
    count(trending_date) AS times_trending, min(trending_date) AS first_trending,
    max(trending_date) AS last_trending, list_sort(list(DISTINCT category_name)) AS categories,
    row_number() OVER (PARTITION BY region ORDER BY sum(views) DESC, channel_title NULLS LAST)::INT
        AS rank_in_region
FROM {{enriched_rows}}
GROUP BY region, channel_title
