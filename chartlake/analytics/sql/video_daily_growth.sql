SELECT video_id, region, trending_date, views, lag(trending_date) OVER course AS previous_date,
    views - lag(views) OVER course AS view_gain, likes - lag(likes) OVER course AS like_gain,
    view_gain / (trending_date - previous_date) AS views_per_day,
    100::DOUBLE * view_gain / lag(views) OVER course AS growth_pct,
    coalesce(view_gain < 0, false) AS views_fell
FROM {{current_rows}}
WHERE views > 0
WINDOW course AS (PARTITION BY video_id, region ORDER BY trending_date)
