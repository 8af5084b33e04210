SELECT region, trending_date, category_id, category_name, count(*) AS video_count,
    sum(views)::BIGINT AS total_views, sum(likes)::BIGINT AS total_likes,
    sum(comment_count)::BIGINT AS total_comments, avg(engagement_rate) AS avg_engagement_rate,
    count(DISTINCT channel_title) AS unique_channels,
    round(100 * sum(views) / nullif(sum(sum(views)) OVER (PARTITION BY region, trending_date), 0), 2)
        AS view_share_pct
FROM {{enriched_rows}}
GROUP BY region, trending_date, category_id, category_name
