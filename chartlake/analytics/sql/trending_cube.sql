SELECT grouping(region, category_id, month_start)::INT AS grouping_level, region, category_id,
    month_start, count(*) AS row_count, count(DISTINCT video_id) AS videos,
    count(DISTINCT channel_title) AS channels, sum(views)::BIGINT AS total_views,
    sum(likes)::BIGINT AS total_likes,
    if(sum(views) > 0, 100 * sum(likes) / sum(views), NULL) AS like_pct
FROM (SELECT *, date_trunc('month', trending_date)::DATE AS month_start FROM {{current_rows}})
GROUP BY CUBE (region, category_id, month_start)
HAVING count(*) > 0
