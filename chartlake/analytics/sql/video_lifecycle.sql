SELECT video_id, region, last(title ORDER BY trending_date) AS title,
    last(channel_title ORDER BY trending_date) AS channel_title, min(trending_date) AS first_day,
    max(trending_date) AS last_day, count(*) AS days_trending,
    first(views ORDER BY trending_date) AS entry_views,
    last(views ORDER BY trending_date) AS last_views, max(views) AS peak_views,
    first(trending_date ORDER BY views DESC, trending_date) AS peak_day
FROM {{current_rows}}
GROUP BY ALL
